"""Labelled templates for common licences and notices.

The markup follows the SPDX matching guidelines: text between ``<<beginOptional>>`` and
``<<endOptional>>`` is optional, and ``<<var;name="...";match="...">>`` marks replaceable text. A
``match`` is either an alternation, such as ``2 0|2``, or ``.{min,max}`` for that many arbitrary
words.
"""


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _var(name: str, pattern: str) -> str:
    return f'<<var;name="{name}";match="{pattern}">>'


# Unversioned names of four licence families.
FAMILY_NAMES = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

_LICENSE = _var("spelling", "license|licence")
_THE = _optional("the")
_GRANTED = (
    f"{_var('verb', 'licensed|released|distributed|available|published')} under "
    f"{_optional('the terms of')} {_THE}"
)
_SPDX = "SPDX-License-Identifier:"

_GNU = {
    "gpl-2.0": ("General", "2|2.0"),
    "gpl-3.0": ("General", "3|3.0"),
    "lgpl-2.1": ("Lesser General", "2.1"),
    "lgpl-3.0": ("Lesser General", "3|3.0"),
    "agpl-3.0": ("Affero General", "3|3.0"),
}
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: {_var("bullet", ".{0,1}")} Redistributions of
    source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. {_var("bullet", ".{0,1}")} Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution."""
_HOLDER = _var("holder", ".{1,12}")
_WORK = _var("work", "Software|Materials")
_WORK_IS = _var("work", "Software is|Materials are")
# The tokenizer treats typographic quotes as part of a word.
_AS_IS = _var("quotes", "AS IS|“AS IS”|‘AS IS’")
_BSD_AS_IS = f"""THIS SOFTWARE IS PROVIDED BY {_HOLDER} {_AS_IS}"""
_BSD_DISCLAIMER = f"""
    AND ANY {_var("express", "EXPRESS|EXPRESSED")} OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED
    TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
    DISCLAIMED. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
    EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
    GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND
    ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE
    OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""
_UNLICENSE_LINK = f"For more information, please refer to {_var('scheme', 'http|https')}://unlicense.org"

# Full licence texts as (opening, remainder) pairs.
_LICENSE_TEXTS = {
    "mit-text": (
        f"""Permission is hereby granted, free of charge, to any person obtaining a copy of
        {_var("work", ".{1,12}")} to deal in the {_WORK} without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
        sell copies of the {_WORK}, and to permit persons to whom the {_WORK_IS} furnished to
        do so, subject to the following conditions: The above copyright notice and this permission
        notice {_optional("(including the next paragraph)")} shall be included in all copies or
        substantial portions of the {_WORK}.""",
        f"""THE {_WORK_IS} PROVIDED {_AS_IS}, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
        INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
        PURPOSE AND {_var("spelling", "NONINFRINGEMENT|NON-INFRINGEMENT")}. IN NO EVENT SHALL
        {_HOLDER} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
        CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE {_WORK} OR THE
        USE OR OTHER DEALINGS IN THE {_WORK}.""",
    ),
    "bsd-2-clause": (f"{_BSD_CONDITIONS} {_BSD_AS_IS}", _BSD_DISCLAIMER),
    "bsd-3-clause": (
        f"""{_BSD_CONDITIONS} {_var("bullet", ".{0,1}")} Neither the name of {_HOLDER} nor the names
        of its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission. {_BSD_AS_IS}""",
        _BSD_DISCLAIMER,
    ),
    "isc": (
        f"""Permission to use, copy, modify, and{_optional("/or")} distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice
        and this permission notice appear in all copies.""",
        f"""THE SOFTWARE IS PROVIDED {_AS_IS} AND {_HOLDER} {_var("verb", "DISCLAIMS|DISCLAIM")} ALL
        WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
        AND FITNESS. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
        CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
        WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
        CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain.",
        f"""Anyone is free to copy, modify, publish, use, compile, sell, or distribute this
        software, either in source code form or as a compiled binary, for any purpose, commercial or
        non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author
        or authors of this software dedicate any and all copyright interest in the software to the
        public domain. We make this dedication for the benefit of the public at large and to the
        detriment of our heirs and successors. We intend this dedication to be an overt act of
        relinquishment in perpetuity of all present and future rights to this software under
        copyright law. THE SOFTWARE IS PROVIDED {_AS_IS}, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
        IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
        PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY
        CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
        ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
        SOFTWARE. {_optional(_UNLICENSE_LINK)}""",
    ),
}

NOTICES = (
    *(
        (
            label,
            f"GNU {name} Public {_LICENSE} "
            f"{_optional('as published by the Free Software Foundation')} "
            f"{_optional('either')} version {_var('version', versions)}",
        )
        for label, (name, versions) in _GNU.items()
    ),
    *(
        (
            f"cc-{terms}-{version}",
            f"{_var('name', f'CC {terms}|Creative Commons {name}')} {version}",
        )
        for terms, name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
    ),
    (
        "cc0-1.0",
        f"{_var('name', 'CC0|Creative Commons Zero')} 1.0 {_optional('Universal')}",
    ),
    (
        "apache-2.0",
        f"{_optional(_GRANTED)} Apache {_LICENSE}, {_optional('Version')} 2.0 "
        + _optional(
            "(the License); you may not use this file except in compliance with the License"
        ),
    ),
    (
        "mpl-2.0",
        f"Mozilla Public {_LICENSE}, {_optional(_var('version', 'v|version'))} 2.0",
    ),
    ("mit-notice", f"{_GRANTED} MIT {_LICENSE}"),
    *(
        (label, f"{opening} {rest}")
        for label, (opening, rest) in _LICENSE_TEXTS.items()
    ),
    # Label openings separately because the terms that follow may be truncated or modified.
    *((f"{label}-opening", opening) for label, (opening, _) in _LICENSE_TEXTS.items()),
    (
        "all-rights-reserved",
        f"{_optional('Copyright ' + _var('holder', '.{1,12}'))} All rights reserved.",
    ),
)

SPDX_TAGS = tuple(
    (label, f"{_SPDX} {label}")
    for label in (
        *_GNU,
        "apache-2.0",
        "mpl-2.0",
        "mit",
        "bsd-2-clause",
        "bsd-3-clause",
        "isc",
    )
)

TEMPLATES = (*FAMILY_NAMES, *NOTICES, *SPDX_TAGS)
