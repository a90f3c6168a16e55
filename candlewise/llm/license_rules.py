"""Signatures of software and content licences, as regular expressions over lower-case words.

The text they see has its words joined by single spaces and nothing else, so
"Version 2.0" reads "version 2 0". Each licence has the ways its identifier is
written, its names, and sentences that only its own text or notice has.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Rule(NamedTuple):
    """``keyword`` must stand in a text for ``pattern`` to be tried. A higher ``priority`` suppresses what it contains."""

    label: str
    keyword: str
    pattern: str
    priority: int


#: Label, keyword, identifier, names, and sentences of the licence's own text.
LICENSES = [
    ("apache-2.0", "apache", "apache 2 0", ["apache (?:software )?license,? (?:version |v ?)?2(?: 0)?", "apache 2(?: 0)? license", "asl 2 0"],
     ["licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
      "apache license version 2 0 january 2004"]),
    ("apache-1.1", "apache", "apache 1 1", ["apache (?:software )?license (?:version |v ?)?1 1"],
     ["this product includes software developed by the apache software foundation"]),
    ("apache-1.0", "apache", "apache 1 0", ["apache (?:software )?license (?:version |v ?)?1 0"],
     ["this product includes software developed by the apache group"]),
    ("mit", "mit", "mit", ["(?:the )?mit license", "mit licensed", "licensed under (?:the )?mit", "mit x11 license", "expat license"], []),
    ("mit", "permission is hereby granted", "x11", [],
     ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"]),
    ("mit-0", "mit", "mit 0", ["mit no attribution(?: license)?", "mit 0 license"], []),
    ("isc", "isc", "isc", ["(?:the )?isc license", "internet systems consortium license"], []),
    ("isc", "permission to use copy modify", "isc veillard", [],
     ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided"]),
    ("0bsd", "bsd", "0bsd", ["(?:bsd )?zero clause(?: bsd)? license", "free public license 1 0 0"], []),
    ("bsd-2-clause", "bsd", "bsd 2 clause", ["(?:2|two) clause bsd(?: license)?", "simplified bsd license", "freebsd license", "bsd 2 clause license"], []),
    ("bsd-3-clause", "bsd", "bsd 3 clause", ["(?:3|three) clause bsd(?: license)?", "(?:new|modified|revised) bsd license", "bsd 3 clause license"], []),
    ("bsd-3-clause", "endorse or promote", "bsd 3 clause lbnl", [],
     ["neither the names? of .{1,120} nor the names of its contributors may be used to endorse or promote products"]),
    ("bsd-4-clause", "bsd", "bsd 4 clause", ["(?:4|four) clause bsd(?: license)?", "original bsd license"],
     ["all advertising materials mentioning features or use of this software must display .{1,160}bsd"]),
    ("bsd", "bsd", "bsd", ["bsd (?:style )?license", "licensed under (?:the )?bsd", "berkeley software distribution license"], []),
    ("bsd", "redistribution and use in source", "bsd source code", [],
     ["redistribution and use in source and binary forms with or without modification are permitted provided that"]),
    ("gpl-1.0", "general public license", "gpl 1 0(?: only| or later)?", ["(?:gnu )?general public license (?:version |v ?)1"], []),
    ("gpl-2.0", "general public license", "gpl 2 0(?: only)?", ["(?:gnu )?general public license (?:as published by the free software foundation )?(?:version |v ?)2"],
     ["gnu general public license version 2 june 1991"]),
    ("gpl-2.0", "gpl", "gpl 2", ["(?:gnu )?gpl ?v ?2(?: only)?", "gpl version 2", "gnu gpl 2"], []),
    ("gpl-2.0-or-later", "general public license", "gpl 2 0 or later", ["general public license .{0,70}either version 2 of the license or at your option any later version"], []),
    ("gpl-2.0-or-later", "gpl", "gpl 2 0 plus", ["gpl ?v ?2(?: 0)? or (?:later|any later version)"], []),
    ("gpl-3.0", "general public license", "gpl 3 0(?: only)?", ["(?:gnu )?general public license (?:as published by the free software foundation )?(?:version |v ?)3"],
     ["gnu general public license version 3 29 june 2007"]),
    ("gpl-3.0", "gpl", "gpl 3", ["(?:gnu )?gpl ?v ?3(?: only)?", "gpl version 3", "gnu gpl 3"], []),
    ("gpl-3.0-or-later", "general public license", "gpl 3 0 or later", ["general public license .{0,70}either version 3 of the license or at your option any later version"], []),
    ("gpl-3.0-or-later", "gpl", "gpl 3 0 plus", ["gpl ?v ?3(?: 0)? or (?:later|any later version)"], []),
    ("gpl", "gpl", "gpl", ["gnu gpl", "gpl license", "licensed under (?:the )?(?:gnu )?gpl", "gpl compatible license"], []),
    ("lgpl-2.0", "library general public", "lgpl 2 0(?: only| or later)?", ["(?:gnu )?library general public license(?: (?:version |v ?)2(?: 0)?)?"], []),
    ("lgpl-2.1", "lesser general public", "lgpl 2 1(?: only| or later)?", ["(?:gnu )?lesser general public license (?:version |v ?)2 1"],
     ["gnu lesser general public license version 2 1 february 1999"]),
    ("lgpl-3.0", "lesser general public", "lgpl 3 0(?: only| or later)?", ["(?:gnu )?lesser general public license (?:version |v ?)3"], []),
    ("lgpl", "lesser general public", "lgpl", ["(?:gnu )?lesser general public license"], []),
    ("lgpl", "lgpl", "gnu lgpl", ["(?:gnu )?lgpl ?(?:v ?[23](?: [01])?)?", "lgpl license"], []),
    ("agpl-3.0", "affero", "agpl 3 0(?: only| or later)?", ["(?:gnu )?affero general public license(?: (?:version |v ?)3)?"],
     ["gnu affero general public license version 3 19 november 2007"]),
    ("agpl-3.0", "agpl", "agpl", ["(?:gnu )?agpl ?(?:v ?3)?", "agpl license"], []),
    ("gfdl-1.3", "documentation license", "gfdl 1 3(?: only| or later)?", ["(?:gnu )?free documentation license (?:version )?1 3"], []),
    ("gfdl-1.2", "documentation license", "gfdl 1 2(?: only| or later)?", ["(?:gnu )?free documentation license (?:version )?1 2"], []),
    ("gfdl", "documentation license", "gfdl", ["(?:gnu )?free documentation license"], []),
    ("mpl-2.0", "mozilla", "mpl 2 0", ["mozilla public license (?:version |v ?)?2(?: 0)?"],
     ["this source code form is subject to the terms of the mozilla public license v 2 0"]),
    ("mpl-1.1", "mozilla", "mpl 1 1", ["mozilla public license (?:version |v ?)?1 1"], []),
    ("mpl", "mozilla", "mpl", ["mozilla public license"], []),
    ("mpl-2.0", "mpl", "mpl 2", ["mpl ?(?:v ?)?2 0 license", "licensed under (?:the )?mpl"], []),
    ("epl-2.0", "eclipse", "epl 2 0", ["eclipse public license (?:version |v ?)?2(?: 0)?"], []),
    ("epl-1.0", "eclipse", "epl 1 0", ["eclipse public license (?:version |v ?)?1(?: 0)?"], []),
    ("epl", "eclipse", "epl", ["eclipse public license"], []),
    ("edl-1.0", "eclipse", "edl 1 0", ["eclipse distribution license(?: v ?1 0)?"], []),
    ("cddl-1.1", "common development", "cddl 1 1", ["common development and distribution license (?:version )?1 1"], []),
    ("cddl-1.0", "common development", "cddl 1 0", ["common development and distribution license(?: (?:version )?1 0)?"], []),
    ("cddl", "cddl", "cddl", ["cddl license", "licensed under (?:the )?cddl"], []),
    ("cpl-1.0", "common public", "cpl 1 0", ["common public license(?: (?:version )?1 0)?"], []),
    ("cpal-1.0", "common public attribution", "cpal 1 0", ["common public attribution license(?: (?:version )?1 0)?"], []),
    ("eupl-1.2", "european union public", "eupl 1 2", ["european union public licen[cs]e (?:version |v ?)?1 2"], []),
    ("eupl-1.1", "european union public", "eupl 1 1", ["european union public licen[cs]e (?:version |v ?)?1 1"], []),
    ("eupl", "european union public", "eupl", ["european union public licen[cs]e"], []),
    ("osl-3.0", "open software", "osl 3 0", ["open software license(?: (?:version |v ?)?3 0)?"], ["licensed under the open software license version 3 0"]),
    ("afl-3.0", "academic free", "afl 3 0", ["academic free license(?: (?:version |v ?)?3 0)?"], ["licensed under the academic free license version 3 0"]),
    ("artistic-2.0", "artistic", "artistic 2 0", ["artistic license (?:version )?2(?: 0)?"], []),
    ("artistic-1.0", "artistic", "artistic 1 0(?: perl)?", ["artistic license(?: (?:version )?1 0)?", "perl artistic license"], []),
    ("perl", "perl", "perl 5", ["same terms as perl itself .{0,80}license", "license .{0,80}same terms as perl itself", "perl 5 license"], []),
    ("bsl-1.0", "boost", "bsl 1 0", ["boost software license(?: (?:version )?1 0)?"], ["distributed under the boost software license version 1 0"]),
    ("busl-1.1", "business source", "busl 1 1", ["business source license(?: (?:version )?1 1)?"], ["on the change date .{1,80}business source license"]),
    ("elastic-2.0", "elastic", "elastic 2 0", ["elastic license (?:version |v ?)?2(?: 0)?", "elastic license"], []),
    ("sspl-1.0", "server side public", "sspl 1 0", ["server side public license(?: (?:version |v ?)?1)?"], []),
    ("polyform-noncommercial", "polyform", "polyform noncommercial 1 0 0", ["polyform noncommercial license(?: 1 0 0)?"], []),
    ("polyform-small-business", "polyform", "polyform small business 1 0 0", ["polyform small business license(?: 1 0 0)?"], []),
    ("prosperity-3.0", "prosperity", "prosperity 3 0 0", ["prosperity public license(?: 3 0 0)?"], []),
    ("parity-7.0", "parity", "parity 7 0 0", ["parity public license(?: 7 0 0)?"], []),
    ("unlicense", "unlicense", "unlicense", ["the unlicense", "unlicense license", "unlicense org"], []),
    ("unlicense", "unencumbered software", "unlicense text", [], ["this is free and unencumbered software released into the public domain"]),
    ("wtfpl", "what the fuck", "wtfpl", ["do what the fuck you want to public license"], []),
    ("wtfpl", "wtfpl", "wtfpl 2", ["wtfpl license", "licensed under (?:the )?wtfpl"], []),
    ("zlib", "zlib", "zlib", ["zlib(?: libpng)? license", "licensed under (?:the )?zlib"], []),
    ("zlib", "altered source versions", "zlib acknowledgement", [], ["altered source versions must be plainly marked as such .{0,120}license"]),
    ("libpng", "libpng", "libpng(?: 2 0)?", ["(?:the )?libpng license", "png reference library license"], []),
    ("ijg", "independent jpeg", "ijg", ["independent jpeg group license"], []),
    ("openssl", "openssl", "openssl", ["openssl license", "openssl project license"], ["this product includes software developed by the openssl project .{0,400}license"]),
    ("ssleay", "ssleay", "ssleay standalone", ["(?:original )?ssleay license"], []),
    ("curl", "curl", "curl", ["(?:the )?curl license"], []),
    ("python-2.0", "python", "python 2 0", ["python (?:software foundation )?license(?: (?:version )?2)?", "psf license agreement"], []),
    ("psf-2.0", "psf", "psf 2 0", ["psf license"], []),
    ("ruby", "ruby", "ruby", ["ruby license", "ruby s license", "same license as ruby"], []),
    ("php-3.01", "php", "php 3 01", ["php license (?:version )?3 01", "php license"], ["this source file is subject to version 3 01 of the php license"]),
    ("vim", "vim", "vim", ["(?:the )?vim license"], []),
    ("postgresql", "postgresql", "postgresql", ["postgresql licen[cs]e"], []),
    ("tcl", "tcl", "tcl", ["tcl tk license", "tcl license"], []),
    ("ncsa", "ncsa", "ncsa", ["(?:university of illinois )?ncsa open source license", "ncsa license"], []),
    ("llvm-exception", "llvm", "apache 2 0 with llvm exception", ["apache license .{0,20}with llvm exceptions?"], []),
    ("classpath-exception", "classpath", "gpl 2 0 with classpath exception 2 0", ["general public license .{0,80}classpath exception"], []),
    ("upl-1.0", "universal permissive", "upl 1 0", ["universal permissive license(?: (?:version |v ?)?1 0)?"], []),
    ("ms-pl", "microsoft", "ms pl", ["microsoft public license"], []),
    ("ms-rl", "microsoft", "ms rl", ["microsoft reciprocal license"], []),
    ("ms-eula", "microsoft", "microsoft eula", ["microsoft software license terms"], []),
    ("cecill-2.1", "cecill", "cecill 2 1", ["cecill (?:free software )?licen[cs]e(?: (?:version |v ?)?2(?: 1)?)?"], []),
    ("cecill-b", "cecill", "cecill b", ["cecill b (?:free software )?licen[cs]e"], []),
    ("cecill-c", "cecill", "cecill c", ["cecill c (?:free software )?licen[cs]e"], []),
    ("ofl-1.1", "open font", "ofl 1 1", ["(?:sil )?open font license(?: (?:version )?1 1)?"], ["this font software is licensed under the sil open font license"]),
    ("ubuntu-font-1.0", "ubuntu font", "ubuntu font 1 0", ["ubuntu font licen[cs]e(?: (?:version )?1 0)?"], []),
    ("bitstream-vera", "bitstream", "bitstream vera", ["bitstream vera (?:fonts? )?license"], []),
    ("unicode", "unicode", "unicode (?:dfs 2016|3 0)", ["unicode license(?: v3| agreement)?"], []),
    ("icu", "icu", "icu", ["icu license"], []),
    ("w3c", "w3c", "w3c", ["w3c software (?:notice and )?(?:and document )?license"], []),
    ("x11-opengroup", "x consortium", "x11 distribute modifications variant", ["x consortium license"], []),
    ("hpnd", "historical permission", "hpnd", ["historical permission notice and disclaimer license"], []),
    ("ecl-2.0", "educational community", "ecl 2 0", ["educational community license(?: (?:version )?2 0)?"], []),
    ("qpl-1.0", "q public", "qpl 1 0", ["q public license(?: (?:version )?1 0)?"], []),
    ("sleepycat", "sleepycat", "sleepycat", ["sleepycat(?: public)? license"], []),
    ("nokia", "nokia", "nokia", ["nokia open source license"], []),
    ("ipl-1.0", "ibm public", "ipl 1 0", ["ibm public license(?: (?:version )?1 0)?"], []),
    ("apsl-2.0", "apple public", "apsl 2 0", ["apple public source license(?: (?:version )?2 0)?"], []),
    ("npl-1.1", "netscape", "npl 1 1", ["netscape public license(?: (?:version )?1 1)?"], []),
    ("sissl", "sun industry", "sissl", ["sun industry standards source license"], []),
    ("spl-1.0", "sun public", "spl 1 0", ["sun public license(?: (?:version )?1 0)?"], []),
    ("rpl-1.5", "reciprocal public", "rpl 1 5", ["reciprocal public license(?: 1 5)?"], []),
    ("watcom-1.0", "watcom", "watcom 1 0", ["(?:sybase )?open watcom public license"], []),
    ("intel", "intel", "intel", ["intel open source license", "intel simplified software license"], []),
    ("nvidia", "nvidia", "licenseref nvidia", ["nvidia (?:software |source code )?license(?: agreement)?"], []),
    ("json", "used for good", "json", ["license .{0,1200}shall be used for good not evil", "shall be used for good not evil .{0,400}license"], []),
    ("beerware", "beer", "beerware", ["beer ?ware license"], []),
    ("cc0-1.0", "cc0", "cc0 1 0", ["cc0(?: 1 0)?(?: universal)? (?:public domain dedication|license)", "licensed under cc0"], []),
    ("cc0-1.0", "creative commons", "cc0", ["creative commons (?:zero|cc0)(?: 1 0)?(?: universal)?(?: license)?"], []),
    ("cc-by-4.0", "cc by", "cc by 4 0", ["licensed under (?:a |the )?cc by 4(?: 0)?", "cc by 4 0 license"], []),
    ("cc-by-3.0", "cc by", "cc by 3 0", ["licensed under (?:a |the )?cc by 3(?: 0)?", "cc by 3 0 license"], []),
    ("cc-by-sa-4.0", "cc by sa", "cc by sa 4 0", ["licensed under (?:a |the )?cc by sa 4(?: 0)?", "cc by sa 4 0 license"], []),
    ("cc-by-sa-3.0", "cc by sa", "cc by sa 3 0", ["licensed under (?:a |the )?cc by sa 3(?: 0)?", "cc by sa 3 0 license"], []),
    ("cc-by-nc-4.0", "cc by nc", "cc by nc 4 0", ["licensed under (?:a |the )?cc by nc 4(?: 0)?", "cc by nc 4 0 license"], []),
    ("cc-by-nd-4.0", "cc by nd", "cc by nd 4 0", ["licensed under (?:a |the )?cc by nd 4(?: 0)?", "cc by nd 4 0 license"], []),
    ("cc-by-nc-sa-4.0", "cc by nc sa", "cc by nc sa 4 0", ["licensed under (?:a |the )?cc by nc sa 4(?: 0)?", "cc by nc sa 4 0 license"], []),
    ("cc-by-nc-nd-4.0", "cc by nc nd", "cc by nc nd 4 0", ["licensed under (?:a |the )?cc by nc nd 4(?: 0)?", "cc by nc nd 4 0 license"], []),
    ("cc-by", "creative commons", "cc by", ["creative commons attribution(?: [2-4] [05])?(?: international| unported| generic)?(?: license)?"], []),
    ("cc-by-sa", "creative commons", "cc by sa", ["creative commons attribution share ?alike(?: [2-4] [05])?(?: international| unported| generic)?(?: license)?"], []),
    ("cc-by-nc", "creative commons", "cc by nc", ["creative commons attribution non ?commercial(?: [2-4] [05])?(?: international| unported| generic)?(?: license)?"], []),
    ("cc-by-nd", "creative commons", "cc by nd", ["creative commons attribution no ?deriv(?:s|atives)(?: [2-4] [05])?(?: international| unported)?(?: license)?"], []),
    ("cc-by-nc-sa", "creative commons", "cc by nc sa", ["creative commons attribution non ?commercial share ?alike(?: [2-4] [05])?(?: international| unported)?(?: license)?"], []),
    ("cc-by-nc-nd", "creative commons", "cc by nc nd", ["creative commons attribution non ?commercial no ?deriv(?:s|atives)(?: [2-4] [05])?(?: international| unported)?(?: license)?"], []),
    ("odbl-1.0", "open database", "odbl 1 0", ["open (?:data commons )?(?:open )?database license(?: (?:version |v ?)?1 0)?"], []),
    ("odc-by-1.0", "open data commons", "odc by 1 0", ["open data commons attribution license(?: (?:version |v ?)?1 0)?"], []),
    ("pddl-1.0", "public domain", "pddl 1 0", ["open data commons public domain dedication and licen[cs]e"], []),
    ("cdla-permissive", "community data", "cdla permissive (?:1|2) 0", ["community data license agreement permissive(?: (?:version )?[12] 0)?"], []),
    ("cdla-sharing", "community data", "cdla sharing 1 0", ["community data license agreement sharing(?: (?:version )?1 0)?"], []),
    ("ogl-uk-3.0", "open government", "ogl uk 3 0", ["open government licen[cs]e(?: (?:version |v ?)?3 0)?"], []),
    ("etalab-2.0", "etalab", "etalab 2 0", ["etalab (?:2 0 )?open license", "licence ouverte .{0,20}etalab"], []),
    ("openrail-m", "openrail", "licenseref openrail m", ["(?:creativeml |bigscience |bigcode )?openrail m license"], []),
    ("llama", "llama", "licenseref llama", ["llama [0-9](?: [0-9])? community license(?: agreement)?"], []),
    ("proprietary", "all rights reserved", "licenseref proprietary", ["all rights reserved .{0,200}(?:no|without) (?:a |prior |written )*licen[cs]e"], []),
    ("commercial", "commercial license", "licenseref commercial", ["(?:requires|under|purchase) an? commercial license"], []),
    ("eula", "end user license", "licenseref eula", ["end user license agreement"], []),
]

def _fixed_parts(pattern: str) -> list[str]:
    """Runs of plain characters that stand in every match of ``pattern``."""
    inner = None
    while inner != pattern:  # groups may be optional or have alternatives, so none counts; innermost first
        inner, pattern = pattern, re.sub(r"\([^()]*\)\??", "\n", pattern)
    return [part.strip() for part in re.split(r"\n|.\?|\.\{[^}]*\}|\[[^]]*\]\??", pattern) if part.strip()]


def rules() -> list[Rule]:
    """All signatures: identifiers (priority 4), own sentences (3), and names with (2) and without (1) a version."""
    def rule(label: str, keyword: str, pattern: str, priority: int) -> Rule:
        parts = _fixed_parts(pattern)
        # Not every name of a licence holds its keyword: the Expat License is MIT's.
        sure = keyword if any(keyword in part for part in parts) else max(parts, key=len)
        return Rule(label, sure, rf"(?<![^ ]){pattern}(?= |\z)", priority)

    out = []
    for label, keyword, identifier, names, sentences in LICENSES:
        out.append(Rule(label, "spdx license identifier", rf"spdx license identifier {identifier}(?= |\z)", 4))
        out += [rule(label, keyword, s, 3) for s in sentences]
        out += [rule(label, keyword, n, 2 if any(c.isdigit() for c in label) else 1) for n in names]
    return out


def vocabulary() -> list[str]:
    """Strings of which every text that some rule matches holds at least one."""
    parts = [_fixed_parts(rule.pattern) for rule in rules()]
    held = {"licen", *(max(p, key=len) for p in parts if not any("licen" in part for part in p))}
    return sorted(h for h in held if not any(other in h for other in held - {h}))
