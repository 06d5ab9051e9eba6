"""Signature rules of the license scan.

Patterns are written for normalised text: lower-case words with one blank
between them and no punctuation, so "Apache License, Version 2.0" reads
``apache license version 2 0``.  One rule per line: priority, label, keyword,
pattern.  The keyword is a string that every match contains; a text without it
never meets the pattern.  Priority 3 is a full notice, 2 a named license, 1 a mention.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A signature: its label, what it outranks, the keyword that gates it, and its pattern."""

    priority: int
    label: str
    keyword: str
    pattern: str
    base: bool = False


#: Plain phrases, counted at every place where their words stand in a row.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

SIGNATURES = r"""
3 apache-2.0 | apache | licensed under the apache license version 2 0
3 apache-2.0 | apache | apache org licenses license 2 0
3 apache-2.0 | apache | subject to the apache license(?: version)? 2(?: 0)?
2 apache-2.0 | apache | apache(?: software)? license(?: version| v)? ?2(?: 0)?
2 apache-1.1 | apache | apache(?: software)? license(?: version| v)? 1 1
2 apache-1.0 | apache | apache(?: software)? license(?: version| v)? 1 0
1 apache | apache | apache(?: software)? licen[cs]ed?
3 mit | permission is hereby granted | permission is hereby granted free of charge to any person obtaining a copy
3 mit | without warranty of any kind | the software is provided as is without warranty of any kind
3 mit-0 | mit no attribution | mit no attribution(?: license)?
2 mit | mit licen | (?:the )?mit licen[cs]ed?
2 mit | mit | (?:licensed|released|distributed) under(?: the)?(?: terms of the)? mit
2 mit | expat licen | expat licen[cs]e
2 mit | x11 licen | x11 licen[cs]e
3 bsd | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
3 bsd-3-clause | endorse or promote | neither the name of .{1,80}? endorse or promote products
3 bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software
2 bsd-2-clause | bsd | (?:simplified|freebsd|2 clause|two clause) bsd(?: licen[cs]e)?
2 bsd-2-clause | bsd | bsd 2(?: clause)?(?: licen[cs]e)?
2 bsd-3-clause | bsd | (?:new|modified|revised|3 clause|three clause) bsd(?: licen[cs]e)?
2 bsd-3-clause | bsd | bsd 3(?: clause)?(?: licen[cs]e)?
2 bsd-4-clause | bsd | (?:original|4 clause|four clause) bsd(?: licen[cs]e)?
2 0bsd | bsd | (?:zero clause bsd|0bsd)(?: licen[cs]e)?
1 bsd | bsd | bsd(?: style)? licen[cs]ed?
3 gpl | free software foundation | under the terms of the gnu general public license as published by the free software foundation
3 gpl | without even the implied warranty | without even the implied warranty of merchantability or fitness for a particular purpose
3 gpl | received a copy of the gnu | you should have received a copy of the gnu general public license
1 gpl | gpl | (?:gnu )?gpl(?:ed)?
1 gpl | gnu | gnu(?: general)? public licen[cs]e
2 gfdl | free documentation | (?:gnu )?free documentation licen[cs]e(?: version 1 [123])?
1 gfdl | gfdl | gfdl(?: 1 [123])?
2 gpl-classpath | classpath exception | (?:gpl |license )?(?:2 0 )?(?:with )?(?:the )?classpath exception
2 mpl-2.0 | mozilla | (?:subject to the terms of the )?mozilla public licen[cs]e(?: version| v)? 2(?: 0)?
2 mpl-1.1 | mozilla | mozilla public licen[cs]e(?: version| v)? 1 1
2 mpl-1.0 | mozilla | mozilla public licen[cs]e(?: version| v)? 1 0
1 mpl | mozilla | mozilla public licen[cs]e
1 mpl | mpl | mpl(?: [12] [01])
2 epl-2.0 | eclipse | eclipse public licen[cs]e(?: version| v)? ?2(?: 0)?
2 epl-1.0 | eclipse | eclipse public licen[cs]e(?: version| v)? ?1(?: 0)?
2 edl-1.0 | eclipse | eclipse distribution licen[cs]e(?: version| v)? ?(?:1(?: 0)?)?
1 epl | eclipse | eclipse public licen[cs]e
2 cddl-1.1 | common development | common development and distribution licen[cs]e(?: cddl)?(?: version| v)? 1 1
2 cddl-1.0 | common development | common development and distribution licen[cs]e(?: cddl)?(?: version| v)?(?: 1 0)?
1 cddl | cddl | cddl(?: 1 [01])?
2 cpl-1.0 | common public | common public licen[cs]e(?: version| v)?(?: 1 0)?
2 ipl-1.0 | ibm public | ibm public licen[cs]e(?: version| v)?(?: 1 0)?
2 eupl | european union public | european union public licen[cs]e(?: version| v)?(?: 1 [012])?
1 eupl | eupl | eupl(?: 1 [012])?
2 isc | isc licen | (?:the )?isc licen[cs]e
3 isc | permission to use copy modify | permission to use copy modify and or distribute this software for any purpose with or without fee
2 artistic-2.0 | artistic | artistic licen[cs]e(?: version| v)? 2(?: 0)?
2 artistic-1.0 | artistic | artistic licen[cs]e(?: version| v)? 1(?: 0)?
1 artistic | artistic | (?:the )?artistic licen[cs]e
2 perl | same terms as perl | under the same terms as perl(?: itself)?
2 bsl-1.0 | boost | boost software licen[cs]e(?: version| v)?(?: 1 0)?
2 zlib | zlib | zlib(?: libpng)? licen[cs]e
3 zlib | misrepresented | the origin of this software must not be misrepresented
2 libpng | libpng | libpng licen[cs]e(?: version 2)?
2 unlicense | unlicense | (?:the )?unlicense(?: org)?
3 unlicense | free and unencumbered | this is free and unencumbered software released into the public domain
2 wtfpl | wtfpl | wtfpl(?: version 2)?
2 public-domain | public domain | (?:released |placed |dedicated )(?:in|into|to) the public domain
1 public-domain | public domain | public domain
2 python-2.0 | python software foundation | python software foundation licen[cs]e(?: version 2)?
2 php-3.01 | php licen | php licen[cs]e(?: version)?(?: 3 01)?
2 ruby | ruby licen | ruby licen[cs]e
2 postgresql | postgresql licen | postgresql licen[cs]e
2 openssl | openssl licen | openssl licen[cs]e
2 w3c | w3c | w3c software(?: notice and)? licen[cs]e
2 ofl-1.1 | open font | (?:sil )?open font licen[cs]e(?: version| v)?(?: 1 [01])?
2 odbl-1.0 | open database licen | open database licen[cs]e(?: v)?(?: 1 0)?
2 odc-by | open data commons attribution | open data commons attribution licen[cs]e
2 pddl-1.0 | public domain dedication and licen | (?:open data commons )?public domain dedication and licen[cs]e
2 ms-pl | microsoft public | microsoft public licen[cs]e
2 ms-rl | microsoft reciprocal | microsoft reciprocal licen[cs]e
2 osl-3.0 | open software licen | open software licen[cs]e(?: version| v)?(?: [123] [01])?
2 afl-3.0 | academic free | academic free licen[cs]e(?: version| v)?(?: [123] [012])?
2 ecl-2.0 | educational community | educational community licen[cs]e(?: version| v)?(?: 2 0)?
2 ncsa | ncsa | (?:university of illinois )?ncsa(?: open source)? licen[cs]e
2 upl-1.0 | universal permissive | universal permissive licen[cs]e(?: version| v)?(?: 1 0)?
2 vim | vim licen | vim licen[cs]e
2 tcl | tcl tk licen | tcl tk licen[cs]e
2 sleepycat | sleepycat | sleepycat licen[cs]e
2 qpl-1.0 | q public | q public licen[cs]e(?: version)?(?: 1 0)?
2 apsl-2.0 | apple public source | apple public source licen[cs]e(?: version)?(?: [12] [012])?
2 sspl-1.0 | server side public | server side public licen[cs]e(?: version| v)?(?: 1)?
2 busl-1.1 | business source | business source licen[cs]e(?: version)?(?: 1 1)?
2 elastic-2.0 | elastic licen | elastic licen[cs]e(?: version)?(?: 2(?: 0)?)?
2 commons-clause | commons clause | commons clause(?: licen[cs]e)?(?: condition)?(?: v1 0)?
2 polyform | polyform | polyform(?: [a-z]+){1,3} licen[cs]e(?: 1 0 0)?
2 json | good not evil | (?:the software )?shall be used for good not evil
2 beerware | beer ware | beer ware licen[cs]e
2 openrail | openrail | (?:creative ml |bigscience )?openrail(?: m)?(?: licen[cs]e)?
2 llama-community | community license agreement | llama(?: [234])?(?: [0-9])? community license agreement
2 cc0 | cc0 | cc0(?: 1 0)?(?: universal)?
2 cc0 | creative commons zero | creative commons zero(?: v1 0)?(?: universal)?
3 cc0 | waived all copyright | waived all copyright and related or neighboring rights
1 creative-commons | creative commons | creative commons(?: licen[cs]ed?)?
3 reserved | reproduced | no part of this .{1,40}? may be reproduced
2 reserved | reserved | (?:some|all other) rights reserved
2 reserved | alle rechte vorbehalten | alle rechte vorbehalten
2 reserved | tous droits r | tous droits réservés
2 reserved | todos los derechos reservados | todos los derechos reservados
2 no-redistribution | redistribut | (?:may not be|do not|no) redistribut(?:ed?|ion)(?: without(?: prior)?(?: written)? permission)?
2 confidential | confidential | (?:proprietary and confidential|confidential and proprietary)
2 non-commercial | commercial use | (?:for )?non ?commercial use only
2 personal-use | personal use only | for personal use only
2 research-use | research | for (?:academic|research) (?:and [a-z]+ )?(?:use|purposes) only
2 with-permission | permission | (?:used|reprinted|reproduced) (?:with|by) permission
2 eula | end user licen | end user licen[cs]e agreement
1 terms | terms of | subject to (?:the|our) terms of (?:use|service)
1 copyright | copyright | copyright(?: c)?(?: \d{4}){1,2}
1 copyright | © | ©(?: \d{4}){1,2}
2 spdx | spdx license identifier | spdx license identifier(?: [a-z0-9]+){1,4}
1 licensed | licensed under | (?:is |are )?licensed under(?: the)?(?: [a-z0-9]+){1,3}
"""

GNU = {"gpl": ("", "1 2 3"), "lgpl": ("(?:lesser|library) ", "2 2.1 3"), "agpl": ("affero ", "1 3")}
PUBLISHED = "(?: as published by the free software foundation(?: either)?)?"  # stands before the version in the usual notice
COMMONS = {"by": "attribution", "by-sa": "attribution share ?alike", "by-nd": "attribution no ?deriv(?:ative)?s(?: works)?",
           "by-nc": "attribution non ?commercial", "by-nc-sa": "attribution non ?commercial share ?alike",
           "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s(?: works)?"}


def all_rules() -> list[Rule]:
    """Every rule in order: the plain phrases, the signatures above, and the versions of the two large families."""
    rules = [Rule(2, label, phrase, phrase, True) for label, phrase in PHRASES.items()]
    for line in SIGNATURES.strip().splitlines():
        head, keyword, pattern = line.split(" | ", 2)
        rules.append(Rule(int(head[0]), head[2:], keyword, pattern))
    for name, (kind, versions) in GNU.items():
        for version in versions.split():
            number = version.replace(".", " ") + ("" if "." in version else "(?: 0)?")
            for label, later in ((f"{name}-{version}", ""), (f"{name}-{version}-or-later", "(?: of the license)? or(?: at your option)? any later version")):
                rules.append(Rule(3, label, "public license", f"(?:gnu )?{kind}general public license{PUBLISHED}(?: version| v)? {number}{later}"))
                rules.append(Rule(2, label, name, f"{name}(?: version| v)? ?{number}{later or '(?: only)?'}"))
        if kind:
            rules.append(Rule(2, name, "public licen", f"(?:gnu )?{kind}general public licen[cs]e"))
            rules.append(Rule(1, name, name, name))
    for name, title in COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            number = version.replace(".", " ")
            rules.append(Rule(3, f"cc-{name}-{version}", "creative commons", f"creative commons {title}(?: (?:international|unported|generic))? {number}(?: (?:international|unported|generic))?"))
            rules.append(Rule(3, f"cc-{name}-{version}", "cc by", f"cc {name.replace('-', ' ')} {number}"))
            rules.append(Rule(3, f"cc-{name}-{version}", "creativecommons", f"creativecommons org licenses {name.replace('-', ' ')} {number}"))
        rules.append(Rule(2, f"cc-{name}", "creative commons", f"creative commons {title}"))
        if name != "by":
            rules.append(Rule(2, f"cc-{name}", "cc by", f"cc {name.replace('-', ' ')}"))
    return rules
