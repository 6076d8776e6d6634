"""License families and the phrasings that announce them, from which the detection rules are made."""

from __future__ import annotations

#: Label and patterns of the family's name; most specific families first.
#: In patterns a blank stands for any run of separators; texts are matched as lower-case words. Alternatives stand in groups.
FAMILIES = (
    ("agpl-3", (r"gnu affero general public licen[sc]e(?: version| v)? ?3?", r"agpl ?v?3", r"affero gpl")),
    ("lgpl-3", (r"gnu lesser general public licen[sc]e(?: version| v)? 3", r"lesser gpl v?3")),
    ("lgpl-2.1", (r"gnu lesser general public licen[sc]e(?: version| v)? 2 1", r"lesser gpl v?2 1")),
    ("lgpl", (r"gnu lesser general public licen[sc]e", r"lesser general public licen[sc]e")),
    ("lgpl", (r"gnu library general public licen[sc]e",)),
    ("lgpl", (r"lgpl(?: ?v?[23](?: [01])?)?",)),
    ("gpl-3", (r"gnu general public licen[sc]e(?: version| v)? 3", r"gnu general public licen[sc]e as published .{0,60}version 3")),
    ("gpl-3", (r"gpl ?v?3(?: 0)?", r"gnu gpl ?v?3")),
    ("gpl-2", (r"gnu general public licen[sc]e(?: version| v)? 2", r"gnu general public licen[sc]e as published .{0,60}version 2")),
    ("gpl-2", (r"gpl ?v?2(?: 0)?", r"gnu gpl ?v?2")),
    ("gpl", (r"gnu general public licen[sc]e", r"general public licen[sc]e")),
    ("gpl", (r"gnu gpl", r"gpl")),
    ("gfdl", (r"gnu free documentation licen[sc]e",)),
    ("apache-2", (r"apache(?: software)? licen[sc]e(?: version| v)? ?2(?: 0)?", r"apache 2(?: 0)?")),
    ("apache-1.1", (r"apache(?: software)? licen[sc]e(?: version| v)? ?1 1",)),
    ("apache", (r"apache(?: software)? licen[sc]e",)),
    ("mit-0", (r"mit no attribution",)),
    ("mit", (r"mit licen[sc]e", r"expat mit licen[sc]e")),
    ("mit", (r"mit x11 licen[sc]e", r"x11 licen[sc]e")),
    ("mit", (r"expat licen[sc]e",)),
    ("bsd-4", (r"(?:original|4 clause|four clause) bsd licen[sc]e", r"bsd 4 clause")),
    ("bsd-3", (r"(?:new|revised|modified|3 clause|three clause) bsd licen[sc]e", r"bsd 3 clause")),
    ("bsd-2", (r"(?:simplified|freebsd|2 clause|two clause) (?:bsd )?licen[sc]e", r"bsd 2 clause")),
    ("0bsd", (r"zero clause bsd", r"0bsd")),
    ("bsd", (r"bsd(?: style)? licen[sc]e",)),
    ("isc", (r"isc licen[sc]e",)),
    ("mpl-2", (r"mozilla public licen[sc]e(?: version| v)? ?2(?: 0)?",)),
    ("mpl-1.1", (r"mozilla public licen[sc]e(?: version| v)? ?1 1",)),
    ("mpl", (r"mozilla public licen[sc]e",)),
    ("epl-2", (r"eclipse public licen[sc]e(?: version| v)? ?2(?: 0)?",)),
    ("epl", (r"eclipse public licen[sc]e",)),
    ("cddl", (r"common development and distribution licen[sc]e",)),
    ("cpl", (r"common public licen[sc]e",)),
    ("eupl", (r"european union public licen[sc]e",)),
    ("artistic-2", (r"artistic licen[sc]e(?: version| v)? ?2(?: 0)?",)),
    ("artistic", (r"artistic licen[sc]e",)),
    ("boost", (r"boost software licen[sc]e",)),
    ("zlib", (r"zlib(?: libpng)? licen[sc]e",)),
    ("unlicense", (r"the unlicense", r"unlicense org")),
    ("wtfpl", (r"wtfpl",)),
    ("psf", (r"python software foundation licen[sc]e",)),
    ("php", (r"php licen[sc]e",)),
    ("ofl", (r"sil open font licen[sc]e", r"open font licen[sc]e")),
    ("odbl", (r"open database licen[sc]e",)),
    ("odc-by", (r"open data commons attribution licen[sc]e",)),
    ("cc0", (r"cc0(?: 1 0)?",)),
    ("cc0", (r"creative commons zero", r"creative commons public domain dedication")),
    ("cc-by-nc-nd", (r"cc by nc nd(?: [1-4] 0)?",)),
    ("cc-by-nc-sa", (r"cc by nc sa(?: [1-4] 0)?",)),
    ("cc-by-nc", (r"cc by nc(?: [1-4] 0)?",)),
    ("cc-by-nd", (r"cc by nd(?: [1-4] 0)?",)),
    ("cc-by-sa", (r"cc by sa(?: [1-4] 0)?",)),
    ("cc-by", (r"cc by(?: [1-4] [05])?",)),
    ("cc-by-nc-nd", (r"creative commons attribution non ?commercial no ?deriv(?:ative|ativ)e?s",)),
    ("cc-by-nc-sa", (r"creative commons attribution non ?commercial share ?alike",)),
    ("cc-by-nc", (r"creative commons attribution non ?commercial",)),
    ("cc-by-sa", (r"creative commons attribution share ?alike",)),
    ("cc-by-nd", (r"creative commons attribution no ?derivatives",)),
    ("cc-by", (r"creative commons attribution",)),
    ("cc", (r"creative commons licen[sc]e",)),
    ("afl", (r"academic free licen[sc]e",)),
    ("ms-pl", (r"microsoft public licen[sc]e",)),
    ("ms-rl", (r"microsoft reciprocal licen[sc]e",)),
    ("ncsa", (r"university of illinois ncsa open source licen[sc]e", r"ncsa open source licen[sc]e")),
    ("osl", (r"open software licen[sc]e",)),
    ("postgresql", (r"postgresql licen[sc]e",)),
    ("openssl", (r"openssl licen[sc]e",)),
    ("sspl-1.0", (r"server side public licen[sc]e",)),
    ("busl-1.1", (r"business source licen[sc]e",)),
    ("elastic-2.0", (r"elastic licen[sc]e(?: version| v)? ?2(?: 0)?",)),
    ("upl-1.0", (r"universal permissive licen[sc]e",)),
    ("lppl", (r"latex project public licen[sc]e",)),
    ("public-domain", (r"(?:dedicated to|released into|placed in|in) the public domain",)),
    ("proprietary", (r"all rights reserved",)),
    ("proprietary", (r"proprietary and confidential", r"proprietary licen[sc]e")),
)

#: Phrasings around a family's name and how sure each makes the detection; the surest first.
NOTICES = (
    (r"spdx licen[sc]e identifier {name}", 1.0),
    (r"(?:licen[sc]ed|released|distributed|published|available|provided) under (?:the )?(?:terms of )?(?:the )?{name}", 0.95),
    (r"(?:under|subject to|by) (?:the )?(?:terms (?:and conditions )?of )?(?:the )?{name}", 0.85),
    (r"{name}", 0.6),
)

_BSD = "redistribution and use in source and binary forms with or without modification are permitted"
_MIT = "permission is hereby granted free of charge"
_ISC = "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"

#: Label and pattern of sentences and addresses by which the license's own text, or a notice without its name, is known.
#: Where licenses begin alike, the pattern that reaches to their first difference is longer and so wins.
TEXTS = (
    ("mit", _MIT),
    ("mit-0", _MIT + " .{0,500}furnished to do so the software is provided"),
    ("json", _MIT + " .{0,900}the software shall be used for good not evil"),
    ("ncsa", _MIT + " to any person obtaining a copy of this software and associated documentation files the software to deal with the software"),
    ("boost", _MIT + " to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("bsd", _BSD),
    ("bsd-2", _BSD + " .{0,600}materials provided with the distribution this software is provided"),
    ("bsd-3", _BSD + " .{0,600}materials provided with the distribution (?:3 )?(?:neither the name|the names? of)"),
    ("bsd-4", _BSD + " .{0,600}materials provided with the distribution (?:3 )?all advertising materials"),
    ("isc", _ISC),
    ("0bsd", _ISC + " the software is provided"),
    ("hpnd", "permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted"),
    ("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement"),
    ("apache-2", "license shall mean the terms and conditions for use reproduction and distribution as defined by sections 1 through 9"),
    ("gpl-3", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("gpl-2", "the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public license"),
    ("gpl", "the license agreements of most software companies try to keep users at the mercy of those companies"),
    ("agpl-3", "the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("lgpl-3", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3"),
    ("lgpl-3", "gnu lesser general public licen[sc]e as published .{0,60}version 3"),
    ("lgpl-2.1", "gnu lesser general public licen[sc]e as published .{0,60}version 2 1"),
    ("lgpl-2.1", "this is the first released version of the lesser gpl"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("zlib", "without any express or implied warranty in no event will the authors? be held liable for any damages arising from the use of this software"),
    ("wtfpl", "do what the fuck you want to public license"),
    ("cc0", "the laws of most jurisdictions throughout the world automatically confer exclusive copyright and related rights"),
    ("ofl", "the goals of the open font license ofl are to stimulate worldwide development of collaborative font projects"),
    ("artistic", "the intent of this document is to state the conditions under which a package may be copied"),
    ("artistic-2", "this license establishes the terms under which a given free software package may be copied"),
    ("epl", "the accompanying program is provided under the terms of this eclipse public license"),
    ("cpl", "the accompanying program is provided under the terms of this common public license"),
    ("psf", "this license agreement is between the python software foundation"),
    ("beerware", "as long as you retain this notice you can do whatever you want with this stuff"),
    ("fsfap", "copying and distribution of this file with or without modification are permitted in any medium without royalty"),
    ("openssl", "this product includes software developed by the openssl project"),
    ("mit", "opensource org licen[sc]es? mit"),
    ("apache-2", "apache org licenses license 2 0"),
    ("mpl-2", "mozilla org mpl 2 0"),
    ("gpl-3", "gnu org licenses gpl 3 0"),
    ("gpl-2", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("agpl-3", "gnu org licenses agpl 3 0"),
    ("lgpl-3", "gnu org licenses lgpl 3 0"),
    ("lgpl-2.1", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("cc0", "creativecommons org publicdomain zero"),
    ("cc-by", "creativecommons org licenses by"),
    ("cc-by-sa", "creativecommons org licenses by sa"),
    ("cc-by-nd", "creativecommons org licenses by nd"),
    ("cc-by-nc", "creativecommons org licenses by nc"),
    ("cc-by-nc-sa", "creativecommons org licenses by nc sa"),
    ("cc-by-nc-nd", "creativecommons org licenses by nc nd"),
)
