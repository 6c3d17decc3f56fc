"""Built-in templates for standard license notices, written in SPDX license template markup."""

# Phrases that name a license or reserve all rights, mapped to their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

_GRANTED = '<<var;name="grant";match="licensed|released|distributed|published|available">> under'
_LICENSE = '<<var;name="license";match="license|licence">>'
_THE = (
    "<<beginOptional>>the terms of<<endOptional>> <<beginOptional>>the<<endOptional>>"
)
_VERSION = '<<beginOptional>><<var;name="version";match="version|v">><<endOptional>>'

_MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of <<var;name="work";match=".+">>
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or substantial
portions of the Software.
"""

_ISC_TEXT = """
Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
"""

_BULLET = '<<beginOptional>><<var;name="bullet";match="1|2|3|a|b|c">><<endOptional>>'
_BSD_CONDITIONS = f"""
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
{_BULLET} Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
{_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = f"""
{_BULLET} Neither the name of <<var;name="holder";match=".+">> nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED <<var;name="holder";match=".*">> "AS IS"'

# Creative Commons license conditions, mapped from abbreviation to full name.
_CC_CONDITIONS = {
    "sa": "ShareAlike",
    "nd": "NoDerivatives",
    "nc": "NonCommercial",
    "nc-sa": "NonCommercial-ShareAlike",
    "nc-nd": "NonCommercial-NoDerivatives",
}

# GNU licenses as (label, name, version) tuples.
_GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)
_BY_THE_FSF = (
    "<<beginOptional>>as published by the Free Software Foundation,"
    " <<beginOptional>>either<<endOptional>><<endOptional>>"
)

_NOTICES = (
    ("mit", f"{_GRANTED} {_THE} MIT {_LICENSE}"),
    ("mit", _MIT_TEXT),
    ("isc", _ISC_TEXT),
    ("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-3-clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    ("apache-2.0", f"{_GRANTED} {_THE} Apache {_LICENSE}, {_VERSION} 2.0"),
    ("mpl-2.0", f"subject to the terms of the Mozilla Public License, {_VERSION} 2.0"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (
        "cc0-1.0",
        f"{_GRANTED} {_THE} <<beginOptional>>Creative Commons<<endOptional>> CC0",
    ),
    *(
        (label, f"{name} {_BY_THE_FSF} {_VERSION} {version}")
        for label, name, version in _GNU_LICENSES
    ),
    *((f"cc-by-{abbrev}", f"CC BY-{abbrev}") for abbrev in _CC_CONDITIONS),
    *(
        (f"cc-by-{abbrev}", f"Creative Commons Attribution-{full_name}")
        for abbrev, full_name in _CC_CONDITIONS.items()
    ),
)

# (label, template) pairs for the notices and each label's SPDX identifier tag. A label can have multiple templates.
TEMPLATES = (
    *_NOTICES,
    *((label, f"SPDX-License-Identifier: {label}") for label in dict(_NOTICES)),
)
