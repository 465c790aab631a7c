"""Pattern rules for detecting licenses and other terms of use.

Patterns match whole words in normalized text: A-Z is lowercased, and each run of ASCII punctuation
and whitespace is replaced with one space, so ``GPL-2.0`` becomes ``gpl 2 0``. Uppercase words in a
pattern are its keywords. They must appear as whole words in every match, because the pattern is
only evaluated on texts that contain all of them. ``~`` expands to an optional "version" prefix
before a number, and ``@`` to both spellings of "license".
"""

import re
from typing import NamedTuple


class Rule(NamedTuple):
    """A detection rule. ``confidence`` (0 to 1) is how likely a match is to state terms of use."""

    label: str
    pattern: str
    keywords: tuple[str, ...]
    priority: int
    confidence: float


def parse_rules(rules_text: str, priority: int, confidence: float) -> tuple[Rule, ...]:
    """Parse one ``<label> <pattern>`` rule per line, using this module's pattern syntax."""
    rules = []
    for line in rules_text.strip().splitlines():
        label, raw_pattern = line.split(maxsplit=1)
        keywords = tuple(
            map(str.lower, re.findall(r"\b[0-9]*[A-Z][A-Z0-9]*\b", raw_pattern))
        )
        pattern = (
            raw_pattern.lower()
            .replace("~", "(?:version |ver |v ?)?")
            .replace("@", "licen[sc]e")
        )
        rules.append(Rule(label, pattern, keywords, priority, confidence))
    return tuple(rules)


# Phrases that are always reported, even when other rules match the same text.
BASE_RULES = parse_rules(
    """
    gpl      GNU GENERAL PUBLIC LICENSE
    apache   APACHE LICENSE
    cc-by    CC BY
    mit      MIT LICENSE
    """,
    priority=2,
    confidence=0.8,
)

# Excerpts from license texts and their standard notices.
_LICENSE_TEXT_PATTERNS = r"""
    mit             permission is HEREBY granted free of CHARGE to any person obtaining a copy
    mit             this PERMISSION notice shall be included in all copies or SUBSTANTIAL portions
    x11             the name of the x CONSORTIUM shall not be used in ADVERTISING
    bsd             REDISTRIBUTION and use in source and BINARY forms
    bsd             REDISTRIBUTIONS of source code must RETAIN the above copyright notice
    bsd-3-clause    may be used to ENDORSE or PROMOTE products derived from this software
    bsd-4-clause    all ADVERTISING materials MENTIONING features or use of this software
    isc             with or without FEE is HEREBY granted provided that the above copyright notice
    zlib            the ORIGIN of this software must not be MISREPRESENTED
    zlib            ALTERED source versions must be PLAINLY marked as such
    bsl-1.0         any person or ORGANIZATION OBTAINING a copy of the software and accompanying
    postgresql      without FEE and without a written agreement is HEREBY granted
    unlicense       this is free and UNENCUMBERED software released into the public domain
    beerware        you can BUY me a BEER in return
    json            the software shall be used for good not EVIL
    blessing        the author DISCLAIMS copyright to this source code
    fsfap           are permitted in any MEDIUM without ROYALTY provided the copyright notice
    fsful           gives UNLIMITED PERMISSION to copy (?:and or )?distribute
    apache-2.0      LICENSED to the APACHE software foundation asf under one or more contributor
    apache-2.0      APACHE org licenses license 2 0
    gpl             GNU ORG (?:licenses|copyleft) gpl
    lgpl            GNU ORG (?:licenses|copyleft) (?:lgpl|lesser)
    agpl            GNU ORG licenses agpl
    gfdl            GNU ORG (?:licenses|copyleft) fdl
    gfdl            with no INVARIANT SECTIONS no front cover texts
    mpl-2.0         if a copy of the MPL was not distributed with this file
    mpl-2.0         MOZILLA org MPL 2 0
    epl-1.0         ECLIPSE org legal EPL v10
    epl-2.0         ECLIPSE org legal EPL (?:2 0|v20)
    cddl            include this CDDL header in each file
    artistic        same terms as (?:the )?PERL(?: 5)?(?: programming language system)? ITSELF
    ofl             may be SOLD by itself (?:[^ ]+ ){0,12}FONT software
    ofl             with RESERVED FONT names?
    lppl            this work has the LPPL maintenance status
    cc0-1.0         has WAIVED all COPYRIGHT and related or neighbou?ring rights
    cc0-1.0         CREATIVECOMMONS org PUBLICDOMAIN zero
    cc-pdm          CREATIVECOMMONS org PUBLICDOMAIN mark
    cc-by           CREATIVECOMMONS org licenses by
    cc-by-sa        CREATIVECOMMONS org licenses by SA
    cc-by-nd        CREATIVECOMMONS org licenses by nd
    cc-by-nc        CREATIVECOMMONS org licenses by NC
    cc-by-nc-sa     CREATIVECOMMONS org licenses by NC SA
    cc-by-nc-nd     CREATIVECOMMONS org licenses by NC nd
    mit             OPENSOURCE org licenses? mit
    isc             OPENSOURCE org licenses? ISC
    odbl            OPENDATACOMMONS org licenses ODBL
    ogl-uk          contains public SECTOR information LICENSED under the open government @
    proprietary     UNAUTHORIZED COPYING of this file via any medium is strictly prohibited
    proprietary     no part of this (?:[^ ]+ ){1,2}may be REPRODUCED
    proprietary     may not be published BROADCAST REWRITTEN or redistributed
"""

# License names that specify a version or variant.
_VERSION_PATTERNS = r"""
    gpl-1.0         (?:gnu )?GENERAL PUBLIC @ ~1(?: 0)?
    gpl-2.0         (?:gnu )?GENERAL PUBLIC @ (?:gpl )?~2(?: 0)?
    gpl-3.0         (?:gnu )?GENERAL PUBLIC @ (?:gpl )?~3(?: 0)?
    gpl-2.0         GNU general public @ as published by the free software FOUNDATION (?:either )?~2
    gpl-3.0         GNU general public @ as published by the free software FOUNDATION (?:either )?~3
    gpl-2.0         GPL ~2(?: 0)?
    gpl-3.0         GPL ~3(?: 0)?
    gpl-2.0         GPLV2
    gpl-3.0         GPLV3
    lgpl-2.0        LIBRARY GENERAL public @ ~2(?: 0)?
    lgpl-2.1        LESSER GENERAL public @ (?:as published by (?:[^ ]+ ){4,5})?~2 1
    lgpl-3.0        LESSER GENERAL public @ (?:as published by (?:[^ ]+ ){4,5})?~3(?: 0)?
    lgpl-2.0        LGPL ~2(?: 0)?
    lgpl-2.1        LGPL ~2 1
    lgpl-3.0        LGPL ~3(?: 0)?
    lgpl-2.1        LGPLV2 1
    lgpl-3.0        LGPLV3
    agpl-3.0        AFFERO general public @ (?:as published by (?:[^ ]+ ){4,5})?~3(?: 0)?
    agpl-3.0        AGPL ~3(?: 0)?
    agpl-3.0        AGPLV3
    gfdl-1.2        FREE DOCUMENTATION @ ~1 2
    gfdl-1.3        FREE DOCUMENTATION @ ~1 3
    apache-1.1      APACHE (?:software )?@ ~1 1
    apache-2.0      APACHE (?:software )?@ ~2(?: 0)?
    apache-2.0      APACHE ~2(?: 0)? @d?
    apache-2.0      (?:identifier|@|under(?: the)?) APACHE 2 0
    mit-0           MIT no ATTRIBUTION
    0bsd            0BSD
    0bsd            (?:zero|0) CLAUSE BSD
    bsd-2-clause    BSD (?:2|two) CLAUSE
    bsd-2-clause    (?:(?:2|two) clause|simplified) BSD
    bsd-3-clause    BSD (?:3|three) CLAUSE
    bsd-3-clause    (?:(?:3|three) clause|new|modified|revised) BSD
    bsd-4-clause    BSD (?:4|four) CLAUSE
    bsd-4-clause    (?:(?:4|four) clause|original) BSD @
    mpl-1.1         MOZILLA PUBLIC @ ~1 1
    mpl-2.0         MOZILLA PUBLIC @ ~2(?: 0)?
    mpl-1.1         MPL ~1 1
    mpl-2.0         MPL ~2 0
    epl-1.0         ECLIPSE PUBLIC @ ~1 0
    epl-2.0         ECLIPSE PUBLIC @ ~2 0
    epl-1.0         (?:identifier|@|under(?: the)?) EPL ~1 0
    epl-2.0         (?:identifier|@|under(?: the)?) EPL ~2 0
    cddl-1.0        CDDL ~1 0
    cddl-1.1        CDDL ~1 1
    eupl-1.1        EUPL ~1 1
    eupl-1.2        EUPL ~1 2
    artistic-1.0    ARTISTIC (?:@ )?~1 0
    artistic-2.0    ARTISTIC (?:@ )?~2 0
    afl-3.0         ACADEMIC FREE @ (?:afl )?~3 0
    osl-3.0         OPEN SOFTWARE @ (?:osl )?~3 0
    ecl-2.0         EDUCATIONAL COMMUNITY @ ~2 0
    bsl-1.0         BSL 1 0
    busl-1.1        BUSL 1 1
    ofl-1.1         OPEN FONT @ ~1 1
    ofl-1.1         OFL ~1 1
    lppl-1.3        LPPL ~1 3[abc]?
    php-3.01        PHP @ ~3 01
    python-2.0      PSF (?:@ )?~2 0
    zpl-2.1         ZPL ~2 1
    cecill-2.1      CECILL ~2 1
    cecill-b        CECILL b
    cecill-c        CECILL c
    elastic-2.0     ELASTIC @ ~2(?: 0)?
    mulanpsl-2.0    MULAN PSL ~2
    odbl-1.0        ODBL ~1 0
    cc0-1.0         CC0(?: 1 0)?
    cc0-1.0         CREATIVE COMMONS ZERO
    cc-by-sa        CC by SA
    cc-by-nd        CC by nd
    cc-by-nc        CC by NC
    cc-by-nc-sa     CC by NC SA
    cc-by-nc-nd     CC by NC nd
    cc-by-3.0       CC by 3 0
    cc-by-4.0       CC by 4 0
    cc-by-3.0       COMMONS ATTRIBUTION 3 0
    cc-by-4.0       COMMONS ATTRIBUTION 4 0
    cc-by-sa        ATTRIBUTION share ?alike
    cc-by-nd        ATTRIBUTION no ?deriv(?:s|atives?)
    cc-by-nc        ATTRIBUTION non ?commercial
    cc-by-nc-sa     ATTRIBUTION non ?commercial share ?alike
    cc-by-nc-nd     ATTRIBUTION non ?commercial no ?deriv(?:s|atives?)
    cc-by-sa        NAMENSNENNUNG WEITERGABE unter gleichen bedingungen
    cc-by-nc        NAMENSNENNUNG nicht ?kommerziell
    cc-by-nd        NAMENSNENNUNG keine ?bearbeitung(?:en)?
    cc-by-sa        ATTRIBUTION PARTAGE dans les mêmes conditions
    cc-by-nc        ATTRIBUTION pas d(?: |’)utilisation COMMERCIALE
    cc-by-nd        ATTRIBUTION pas de MODIFICATION
    cc-by-sa        COMMONS (?:atribución|reconocimiento) compartir ?igual
    cc-by-nc        COMMONS (?:atribución|reconocimiento) no ?comercial
    cc-by-nd        COMMONS (?:atribución|reconocimiento) sin ?(?:obra ?)?derivadas?
"""

# Names of licenses and license families.
_NAME_PATTERNS = r"""
    gpl             (?:gnu )?GENERAL PUBLIC @
    gpl             GNU GPL
    gpl             (?:under(?: the)?|@) GPL
    gpl             licence PUBLIQUE générale GNU
    gpl             LICENCIA pública general (?:de )?GNU
    lgpl            (?:gnu )?(?:lesser|library) GENERAL PUBLIC @
    lgpl            LGPL
    agpl            (?:gnu )?AFFERO (?:general public @|gpl)
    agpl            AGPL
    gfdl            (?:gnu )?FREE DOCUMENTATION @
    gfdl            GFDL
    apache          APACHE (?:software )?(?:@d?|lizenz)
    apache          licen(?:ce|cia) APACHE
    mit             MIT (?:x11 |expat |style )?LICENSE
    mit             MIT LICENCE
    mit             MIT LICENSED
    mit             LICENSE MIT
    mit             LICENCE MIT
    mit             LICENCIA MIT
    mit             SPDX license identifier MIT
    mit             (?:@d|released) UNDER (?:the )?MIT
    mit             EXPAT @
    x11             X11 @
    bsd             BSD (?:style |like )?(?:@d?|lizenz)
    isc             ISC @
    isc             (?:identifier|@) ISC
    zlib            ZLIB (?:libpng )?@
    libpng          LIBPNG @
    curl            CURL @
    openssl         OPENSSL @
    openldap        OPENLDAP public @
    postgresql      POSTGRESQL @
    python          PYTHON software FOUNDATION @
    php             PHP @
    ruby            RUBY @
    vim             VIM @
    ncsa            NCSA open source @
    w3c             W3C (?:software|document) (?:(?:and document|notice and) ){0,2}@
    unicode         UNICODE (?:inc )?@
    hpnd            HISTORICAL PERMISSION notice and disclaimer
    bsl-1.0         BOOST SOFTWARE @
    mpl             MOZILLA PUBLIC @
    npl             NETSCAPE PUBLIC @
    epl             ECLIPSE PUBLIC @
    edl             ECLIPSE DISTRIBUTION @
    cpl             COMMON PUBLIC @
    cpal            COMMON PUBLIC ATTRIBUTION @
    ipl             IBM PUBLIC @
    spl             SUN PUBLIC @
    qpl             Q PUBLIC @
    zpl             ZOPE PUBLIC @
    rpl             RECIPROCAL PUBLIC @
    erlpl           ERLANG PUBLIC @
    lppl            LATEX PROJECT public @
    apsl            APPLE PUBLIC source @
    cddl            common DEVELOPMENT and DISTRIBUTION @
    eupl            EUROPEAN UNION public @
    cecill          CECILL
    ms-pl           MICROSOFT (?:public|permissive) @
    ms-rl           MICROSOFT RECIPROCAL @
    afl             ACADEMIC FREE @
    osl             OPEN SOFTWARE @
    ecl             EDUCATIONAL COMMUNITY @
    efl             EIFFEL FORUM @
    upl             UNIVERSAL PERMISSIVE @
    artistic        (?:perl|under the(?: terms of the)?) ARTISTIC @
    nasa            NASA open source AGREEMENT
    blueoak         BLUE OAK model @
    mulanpsl        MULAN PERMISSIVE software @
    unlicense       UNLICENSE
    wtfpl           WTFPL
    beerware        BEERWARE
    beerware        BEER WARE @
    ofl             (?:sil )?OPEN FONT @
    ufl             UBUNTU FONT @
    ftl             FREETYPE (?:project )?@
    cern-ohl        CERN (?:open hardware @|ohl)
    sspl            SERVER SIDE public @
    busl            BUSINESS SOURCE @
    fsl             FUNCTIONAL SOURCE @
    elastic         ELASTIC @
    polyform        POLYFORM (?:noncommercial|shield|strict|perimeter|small business|free trial)
    commons-clause  COMMONS CLAUSE
    hippocratic     HIPPOCRATIC @
    openrail        OPENRAIL
    openrail        (?:creativeml|bigscience|bigcode) open RAIL
    odbl            OPEN DATABASE @
    odc-by          open DATA COMMONS ATTRIBUTION @
    pddl            public DOMAIN DEDICATION and @
    cdla            COMMUNITY DATA @ agreement
    ogl-uk          OPEN GOVERNMENT @
    ogl-canada      OPEN GOVERNMENT @ CANADA
    opl             OPEN PUBLICATION @
    etalab          LICENCE OUVERTE
    dl-de           DATENLIZENZ deutschland
    fal             FREE ART @
    fal             LICENCE ART libre
    cc-by           CREATIVE COMMONS (?:attribution|namensnennung|atribución|reconocimiento)
    cc-pdm          public DOMAIN MARK
    public-domain   (?:released|dedicated|placed|is) (?:in|into|to) the PUBLIC DOMAIN
    public-domain   GEMEINFREI
    public-domain   dans le DOMAINE PUBLIC
    public-domain   (?:de|en el|al) DOMINIO público
    proprietary     END USER @ AGREEMENT
    proprietary     PROPRIETARY and CONFIDENTIAL
    proprietary     CONFIDENTIAL and PROPRIETARY
    rights-reserved all RIGHTS RESERVED
    rights-reserved alle RECHTE VORBEHALTEN
    rights-reserved TOUS DROITS réservés
    rights-reserved todos los DERECHOS RESERVADOS
    rights-reserved tutti i DIRITTI RISERVATI
    rights-reserved todos os DIREITOS RESERVADOS
    rights-reserved alle RECHTEN VOORBEHOUDEN
"""

# Generic indicators that terms of use apply, without identifying a specific license.
_HINT_PATTERNS = r"""
    cc              CREATIVE COMMONS
    cc              some RIGHTS RESERVED
    copyleft        COPYLEFT
    copyright       COPYRIGHT (?:c |© ?)?(?:19|20)\d\d
    noncommercial   for (?:personal (?:and )?)?non ?commercial (?:use|purposes) ONLY
    no-warranty     provided as is without WARRANTY of any kind
    unknown         (?:@d|released|distributed) UNDER (?:the terms of )?(?:[^ ]+ ){1,5}?@
    unknown         SPDX license identifier [^ ]+
"""

# Order matters: ties between rules of equal priority go to the earlier rule.
RULES = (
    *parse_rules(_LICENSE_TEXT_PATTERNS, priority=4, confidence=1.0),
    *parse_rules(_VERSION_PATTERNS, priority=3, confidence=0.95),
    *parse_rules(_NAME_PATTERNS, priority=2, confidence=0.8),
    *parse_rules(_HINT_PATTERNS, priority=1, confidence=0.4),
)
