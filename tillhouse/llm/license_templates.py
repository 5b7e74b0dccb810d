"""Licence detection templates, written in the SPDX licence list's template markup.

``<<beginOptional>>`` and ``<<endOptional>>`` enclose optional text, and ``<<var;words="0-8">>`` is a wildcard for the
given number of words. All other text is required. Matching ignores case and punctuation.
"""

# Templates that match only the licence name.
LICENSE_NAMES = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

_GNU_VERSION = (
    "License <<beginOptional>>as published by the Free Software Foundation<<endOptional>> "
    "<<beginOptional>>either<<endOptional>> version"
)
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: <<var;name="bullet";words="0-1">> Redistributions of source code must retain the
    <<beginOptional>>above<<endOptional>> copyright notice, this list of conditions and the following disclaimer.
    <<var;name="bullet";words="0-1">> Redistributions in binary form must reproduce the
    <<beginOptional>>above<<endOptional>> copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution.
"""

# Standard notices and grants, which identify a licence's version or variant.
LICENSE_NOTICES = (
    (
        "apache-2.0",
        """<<beginOptional>>Licensed under the<<endOptional>> Apache License,
        <<beginOptional>>Version<<endOptional>> 2.0
        <<beginOptional>>(the "License"); you may not use this <<var;name="work";words="1-3">> except in compliance
        with the License.<<endOptional>>""",
    ),
    ("gpl-2.0", f"GNU General Public {_GNU_VERSION} 2"),
    ("gpl-3.0", f"GNU General Public {_GNU_VERSION} 3"),
    ("lgpl-2.1", f"GNU Lesser General Public {_GNU_VERSION} 2.1"),
    ("lgpl-3.0", f"GNU Lesser General Public {_GNU_VERSION} 3"),
    ("agpl-3.0", f"GNU Affero General Public {_GNU_VERSION} 3"),
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of
        <<var;name="work";words="1-12">> to deal in the <<var;name="work";words="1-3">>
        without restriction<<beginOptional>>, including
        <<beginOptional>>without limitation<<endOptional>> the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies<<endOptional>>""",
    ),
    ("bsd-2-clause", f"{_BSD_CONDITIONS} THIS SOFTWARE IS PROVIDED"),
    (
        "bsd-3-clause",
        f"""{_BSD_CONDITIONS} <<var;name="bullet";words="0-1">> Neither the <<var;name="holders";words="2-24">> may be
        used to endorse or promote products derived from this software""",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    (
        "mpl-2.0",
        'subject to the terms of the Mozilla Public License, <<var;name="version";words="0-1">> 2.0',
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc0-1.0", "CC0 1.0 <<beginOptional>>Universal<<endOptional>>"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "CC BY-<<beginOptional>>NC-<<endOptional>>SA"),
    (
        "cc-by-sa",
        "Creative Commons Attribution-<<beginOptional>>NonCommercial-<<endOptional>>ShareAlike",
    ),
    ("cc-by-nd", "CC BY-<<beginOptional>>NC-<<endOptional>>ND"),
    (
        "all-rights-reserved",
        '<<beginOptional>>Copyright <<var;name="holder";words="1-12">><<endOptional>> All rights reserved.',
    ),
)
