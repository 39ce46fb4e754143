"""Signature rules for licences, over lower-case words joined by single blanks.

Each line of ``LICENCES`` gives a label, the identifier used in file headers, a
keyword that any wording contains, and the wording as a regular expression.
Lines stand in order of priority: where two detections cover the same words,
the earlier line's counts, so versions come before families.
"""

from __future__ import annotations

from dataclasses import dataclass

LICENCES = r"""
agpl-3 | agpl 3 0 | affero | (gnu )?affero general public licen[sc]e (v|version )?3( 0)?
agpl-1 | agpl 1 0 | affero | affero general public licen[sc]e (v|version )?1( 0)?
agpl | agpl | affero | (gnu )?affero general public licen[sc]e
lgpl-3 | lgpl 3 0 | lesser | (gnu )?lesser general public licen[sc]e (v|version )?3( 0)?
lgpl-2.1 | lgpl 2 1 | lesser | (gnu )?lesser general public licen[sc]e (v|version )?2 1
lgpl-2 | lgpl 2 0 | library general | (gnu )?library general public licen[sc]e (v|version )?2( 0)?
lgpl | lgpl | general public | (gnu )?(lesser|library) general public licen[sc]e
gpl-3 | gpl 3 0 | general public | (gnu )?general public licen[sc]e (v|version )?3( 0)?
gpl-2 | gpl 2 0 | general public | (gnu )?general public licen[sc]e (v|version )?2( 0)?
gpl-1 | gpl 1 0 | general public | (gnu )?general public licen[sc]e (v|version )?1( 0)?
gpl | gpl | general public | (gnu )?general public licen[sc]e
gfdl-1.3 | gfdl 1 3 | free documentation | (gnu )?free documentation licen[sc]e (v|version )?1 3
gfdl-1.2 | gfdl 1 2 | free documentation | (gnu )?free documentation licen[sc]e (v|version )?1 2
gfdl | gfdl | free documentation | (gnu )?free documentation licen[sc]e
apache-2 | apache 2 0 | apache | apache (software )?licen[sc]e (v|version )?2( 0)?
apache-1.1 | apache 1 1 | apache | apache (software )?licen[sc]e (v|version )?1 1
apache-1 | apache 1 0 | apache | apache (software )?licen[sc]e (v|version )?1 0
apache | apache | apache | apache (software )?licen[sc]e
mit-0 | mit 0 | mit | mit no attribution( licen[sc]e)?
mit | mit | mit | (the )?mit (expat )?licen[sc]e
mit-text | mit text | free of charge | permission is hereby granted free of charge to any person obtaining a copy
x11 | x11 | x11 | (the )?(mit )?x11 licen[sc]e
expat | expat | expat | (the )?expat licen[sc]e
isc | isc | isc | (the )?isc licen[sc]e
isc-text | isc text | with or without fee | permission to use copy modify and or distribute this software for any purpose with or without fee
bsd-4-clause | bsd 4 clause | bsd | (original|4 clause|four clause) bsd licen[sc]e|bsd 4 clause licen[sc]e
bsd-3-clause | bsd 3 clause | bsd | (new|revised|modified|3 clause|three clause) bsd licen[sc]e|bsd 3 clause licen[sc]e
bsd-2-clause | bsd 2 clause | bsd | (simplified|2 clause|two clause|free) bsd licen[sc]e|bsd 2 clause licen[sc]e
0bsd | 0bsd | bsd | (zero clause|0 clause) bsd licen[sc]e
bsd | bsd | bsd | bsd (style )?licen[sc]e
bsd-text | bsd text | redistribution | redistribution and use in source and binary forms with or without modification are permitted
mpl-2 | mpl 2 0 | mozilla | mozilla public licen[sc]e (v|version )?2( 0)?
mpl-1.1 | mpl 1 1 | mozilla | mozilla public licen[sc]e (v|version )?1 1
mpl-1 | mpl 1 0 | mozilla | mozilla public licen[sc]e (v|version )?1 0
mpl | mpl | mozilla | mozilla public licen[sc]e
npl | npl 1 1 | netscape | netscape public licen[sc]e( (v|version )?1 [01])?
epl-2 | epl 2 0 | eclipse | eclipse public licen[sc]e (v|version )?2( 0)?
epl-1 | epl 1 0 | eclipse | eclipse public licen[sc]e (v|version )?1( 0)?
epl | epl | eclipse | eclipse public licen[sc]e
edl | edl 1 0 | eclipse | eclipse distribution licen[sc]e( (v|version )?1 0)?
cddl-1.1 | cddl 1 1 | common development | common development and distribution licen[sc]e (v|version )?1 1
cddl | cddl 1 0 | common development | common development and distribution licen[sc]e( (v|version )?1( 0)?)?
cpl | cpl 1 0 | common public | common public licen[sc]e( (v|version )?1 0)?
cpal | cpal 1 0 | common public attribution | common public attribution licen[sc]e( (v|version )?1 0)?
ipl | ipl 1 0 | ibm public | ibm public licen[sc]e( (v|version )?1 0)?
eupl-1.2 | eupl 1 2 | european union | european union public licen[sc]e (v|version )?1 2
eupl-1.1 | eupl 1 1 | european union | european union public licen[sc]e (v|version )?1 1
eupl | eupl | european union | european union public licen[sc]e
cc0 | cc0 1 0 | cc0 | cc0( (v|version )?1 0)?( universal)?
cc-by-nc-nd | cc by nc nd 4 0 | nc nd | cc by nc nd( [1-4] [05])?
cc-by-nc-sa | cc by nc sa 4 0 | nc sa | cc by nc sa( [1-4] [05])?
cc-by-nc | cc by nc 4 0 | by nc | cc by nc( [1-4] [05])?
cc-by-nd | cc by nd 4 0 | by nd | cc by nd( [1-4] [05])?
cc-by-sa | cc by sa 4 0 | by sa | cc by sa( [1-4] [05])?
cc-by | cc by 4 0 | cc by | cc by( [1-4] [05])?
cc-by-nc-nd | attribution noncommercial noderivatives | creative commons | creative commons attribution non ?commercial no ?deriv(ative)?s
cc-by-nc-sa | attribution noncommercial sharealike | creative commons | creative commons attribution non ?commercial share ?alike
cc-by-nc | attribution noncommercial | creative commons | creative commons attribution non ?commercial
cc-by-nd | attribution noderivatives | creative commons | creative commons attribution no ?deriv(ative)?s
cc-by-sa | attribution sharealike | creative commons | creative commons attribution share ?alike
cc0 | creative commons zero | creative commons | creative commons (zero|cc0|public domain dedication)
cc-by | attribution | creative commons | creative commons attribution
artistic-2 | artistic 2 0 | artistic | (perl )?artistic licen[sc]e (v|version )?2( 0)?
artistic-1 | artistic 1 0 | artistic | (perl )?artistic licen[sc]e( (v|version )?1 0)?
bsl-1.0 | bsl 1 0 | boost | boost software licen[sc]e( (v|version )?1 0)?
busl-1.1 | busl 1 1 | business source | business source licen[sc]e( (v|version )?1 1)?
sspl-1 | sspl 1 0 | server side | server side public licen[sc]e( (v|version )?1)?
elastic-2 | elastic 2 0 | elastic | elastic licen[sc]e( (v|version )?2( 0)?)?
unlicense | unlicense | unlicen | (the )?unlicen[sc]e
unlicense-text | unlicense text | public domain | free and unencumbered software released into the public domain
public-domain | public domain | public domain | (released|dedicated|placed|is) (in|into|to) the public domain
wtfpl | wtfpl | wtfpl | (the )?wtfpl( (v|version )?2)?
zlib | zlib | zlib | (the )?zlib( libpng)? licen[sc]e
libpng | libpng 2 0 | libpng | (the )?libpng licen[sc]e( (v|version )?2)?
libpng | png reference library | png reference library | (the )?png reference library licen[sc]e( (v|version )?2)?
openssl | openssl | openssl | openssl licen[sc]e
curl | curl | curl | curl licen[sc]e
psf-2 | psf 2 0 | python | python software foundation licen[sc]e( (v|version )?2)?
python-2 | python 2 0 | python | python licen[sc]e( (v|version )?2 0)?
php-3 | php 3 01 | php | php licen[sc]e( (v|version )?3 0?[01]?)?
ruby | ruby | ruby | ruby licen[sc]e
vim | vim | vim | vim licen[sc]e
tcl | tcl | tcl | tcl tk licen[sc]e
postgresql | postgresql | postgresql | postgresql licen[sc]e
ncsa | ncsa | ncsa | (university of illinois )?ncsa open source licen[sc]e
w3c | w3c | w3c | w3c software (notice and )?licen[sc]e
ofl-1.1 | ofl 1 1 | open font | (sil )?open font licen[sc]e( (v|version )?1 1)?
odbl-1 | odbl 1 0 | open database | open database licen[sc]e( (v|version )?1 0)?
odc-by-1 | odc by 1 0 | open data commons | open data commons attribution licen[sc]e( (v|version )?1 0)?
pddl-1 | pddl 1 0 | open data commons | open data commons public domain dedication( and licen[sc]e)?( 1 0)?
osl-3 | osl 3 0 | open software | open software licen[sc]e( (v|version )?3 0)?
afl-3 | afl 3 0 | academic free | academic free licen[sc]e( (v|version )?3 0)?
ms-pl | ms pl | microsoft public | microsoft public licen[sc]e
ms-rl | ms rl | microsoft reciprocal | microsoft reciprocal licen[sc]e
apsl-2 | apsl 2 0 | apple public | apple public source licen[sc]e( (v|version )?2 0)?
qpl-1 | qpl 1 0 | public | q public licen[sc]e( (v|version )?1 0)?
lppl-1.3c | lppl 1 3c | latex | latex project public licen[sc]e( (v|version )?1 3c?)?
cecill-2.1 | cecill 2 1 | cecill | cecill( free software)? licen[sc]e( agreement)?( (v|version )?2 1)?
mulan-2 | mulanpsl 2 0 | mulan | mulan permissive software licen[sc]e( (v|version )?2)?
blueoak-1 | blueoak 1 0 0 | blue oak | blue oak model licen[sc]e( (v|version )?1 0 0)?
upl-1 | upl 1 0 | universal permissive | universal permissive licen[sc]e( (v|version )?1 0)?
nasa-1.3 | nasa 1 3 | nasa | nasa open source agreement( (v|version )?1 3)?
sgi-b-2 | sgi b 2 0 | sgi | sgi free software licen[sc]e b( (v|version )?2 0)?
openrail-m | openrail m | openrail | (bigscience )?openrail m?( licen[sc]e)?
proprietary | all rights reserved | rights reserved | all rights reserved
"""

#: Further wordings: label, keyword, expression. They rank after the lines above.
WORDINGS = r"""
gpl-3 | either version 3 | terms of the gnu general public licen[sc]e as published by the free software foundation either version 3( of the licen[sc]e)?
gpl-2 | either version 2 | terms of the gnu general public licen[sc]e as published by the free software foundation either version 2( of the licen[sc]e)?
lgpl-3 | either version 3 | terms of the gnu lesser general public licen[sc]e as published by the free software foundation either version 3( of the licen[sc]e)?
lgpl-2.1 | either version 2 1 | terms of the gnu lesser general public licen[sc]e as published by the free software foundation either version 2 1( of the licen[sc]e)?
agpl-3 | either version 3 | terms of the gnu affero general public licen[sc]e as published by the free software foundation either version 3( of the licen[sc]e)?
gpl-3 | gpl | licen[sc]ed under (the )?(gnu )?gpl ?(v|version )?3
gpl-2 | gpl | licen[sc]ed under (the )?(gnu )?gpl ?(v|version )?2
lgpl-3 | lgpl | licen[sc]ed under (the )?(gnu )?lgpl ?(v|version )?3
lgpl-2.1 | lgpl | licen[sc]ed under (the )?(gnu )?lgpl ?(v|version )?2 1
agpl-3 | agpl | licen[sc]ed under (the )?(gnu )?agpl ?(v|version )?3
apache-2 | apache | licen[sc]ed under (the )?apache (v|version )?2( 0)?|apache 2( 0)? licen[sc]e
mit | mit | (dual )?licen[sc]ed under (the )?mit
bsd-3-clause | bsd | licen[sc]ed under (the )?(bsd 3 clause|3 clause bsd|new bsd)
bsd-2-clause | bsd | licen[sc]ed under (the )?(bsd 2 clause|2 clause bsd|simplified bsd)
mpl-2 | mozilla public | subject to the terms of the mozilla public licen[sc]e (v|version )?2 0
aal | attribution assurance | attribution assurance licen[sc]e
amazon-software | amazon software | amazon software licen[sc]e
arphic | arphic | arphic public licen[sc]e
beerware | beer | (the )?beer ?ware licen[sc]e( revision 42)?
bitstream-vera | bitstream | bitstream vera (fonts? )?licen[sc]e
bittorrent | bittorrent | bittorrent open source licen[sc]e( (v|version )?1 [01])?
bzip2 | bzip2 | bzip2 (and libbzip2 )?licen[sc]e
catosl | computer associates | computer associates trusted open source licen[sc]e( (v|version )?1 1)?
cdla-permissive | community data | community data licen[sc]e agreement permissive( (v|version )?[12] 0)?
cdla-sharing | community data | community data licen[sc]e agreement sharing( (v|version )?1 0)?
cern-ohl | cern | cern open hardware licen[sc]e( (v|version )?[12])?
cnri-python | cnri | cnri (open source )?(python )?licen[sc]e( agreement)?
cockroach | cockroachdb | cockroachdb community licen[sc]e
commons-clause | commons clause | commons clause licen[sc]e( condition)?( (v|version )?1 0)?
condor | condor | condor public licen[sc]e( (v|version )?1 [01])?
confluent | confluent | confluent community licen[sc]e( agreement)?( (v|version )?1 0)?
cpol | code project | (the )?code project open licen[sc]e( (v|version )?1 02)?
creativeml-openrail-m | creativeml | creativeml open ?rail m( licen[sc]e)?
cua-opl | cua office | cua office public licen[sc]e( (v|version )?1 0)?
dl-de-by | data licen | data licen[sc]e germany attribution( (v|version )?2 0)?
dsl | design science | design science licen[sc]e
ecl-2 | educational community | educational community licen[sc]e( (v|version )?2 0)?
efl-2 | eiffel | eiffel forum licen[sc]e( (v|version )?[12])?
entessa | entessa | entessa public licen[sc]e
erlpl | erlang | erlang public licen[sc]e( (v|version )?1 1)?
etalab-2 | ouverte | licen[sc]e ouverte( (v|version )?2 0)?
fair | fair | (the )?fair licen[sc]e
frameworx | frameworx | (the )?frameworx (open )?licen[sc]e( 1 0)?
free-art | art | (the )?free art licen[sc]e( (v|version )?1 [23])?|licence art libre( 1 [23])?
ftl | freetype | (the )?freetype (project )?licen[sc]e
giftware | giftware | giftware licen[sc]e
gsoap | gsoap | gsoap public licen[sc]e( (v|version )?1 3b?)?
gust-font | gust | gust font licen[sc]e
hippocratic | hippocratic | hippocratic licen[sc]e( (v|version )?[123] [01])?
icu | icu | icu licen[sc]e
ijg | independent jpeg | independent jpeg group licen[sc]e
imagemagick | imagemagick | imagemagick licen[sc]e
info-zip | info zip | info zip licen[sc]e
intel | intel | intel open source licen[sc]e
interbase | interbase | interbase public licen[sc]e( (v|version )?1 0)?
ipa | ipa font | ipa font licen[sc]e( agreement)?( (v|version )?1 0)?
json | json | (the )?json licen[sc]e
liliq | quebec | licence libre du quebec( permissive| reciprocite)?
llama-2 | llama 2 | llama 2 community licen[sc]e( agreement)?
llama-3 | llama 3 | llama 3( [123])? community licen[sc]e( agreement)?
lpl-1.02 | lucent | lucent public licen[sc]e( (v|version )?1 0[02]?)?
miros | miros | (the )?miros licen[sc]e
motosoto | motosoto | motosoto open source licen[sc]e
ms-lpl | microsoft limited | microsoft limited public licen[sc]e
multics | multics | multics licen[sc]e
naumen | naumen | naumen public licen[sc]e
nethack | nethack | nethack general public licen[sc]e
nokia | nokia | nokia open source licen[sc]e( (v|version )?1 0a?)?
nposl-3 | non profit | non profit open software licen[sc]e( (v|version )?3 0)?
ntp | ntp | (the )?ntp licen[sc]e
oclc-2 | oclc | oclc research public licen[sc]e( (v|version )?2 0)?
ogl-uk-3 | open government | open government licen[sc]e( (v|version )?3( 0)?)?
ogtsl | open group | open group test suite licen[sc]e
oldap-2.8 | openldap | openldap public licen[sc]e( (v|version )?2 8)?
opl-1 | open publication | open publication licen[sc]e( (v|version )?1 0)?
oset | oset | oset (foundation )?public licen[sc]e( (v|version )?2 1)?
parity-7 | parity | parity public licen[sc]e( (v|version )?[67] 0 0)?
polyform-noncommercial | polyform | polyform non ?commercial licen[sc]e( 1 0 0)?
polyform-small-business | polyform | polyform small business licen[sc]e( 1 0 0)?
prosperity-3 | prosperity | (the )?prosperity public licen[sc]e( 3 0 0)?
rpl-1.5 | reciprocal public | reciprocal public licen[sc]e( (v|version )?1 [15])?
rsal-2 | redis | redis source available licen[sc]e( (v|version )?2)?
rscpl | ricoh | ricoh source code public licen[sc]e( (v|version )?1 0)?
simpl-2 | simple public | simple public licen[sc]e( (v|version )?2 0)?
sissl | sun industry | sun industry standards source licen[sc]e( (v|version )?1 [12])?
sleepycat | sleepycat | (the )?sleepycat (public )?licen[sc]e
smlnj | new jersey | standard ml of new jersey (copyright )?licen[sc]e
spl-1 | sun public | sun public licen[sc]e( (v|version )?1 0)?
sugarcrm | sugarcrm | sugarcrm public licen[sc]e( (v|version )?1 1 3)?
timescale | timescale | timescale (community )?licen[sc]e( agreement)?
ubuntu-font | ubuntu | ubuntu font licen[sc]e( (v|version )?1 0)?
unicode | unicode | unicode (data files and software )?licen[sc]e( agreement)?
vsl-1 | vovida | vovida software licen[sc]e( (v|version )?1 0)?
watcom-1 | watcom | sybase open watcom public licen[sc]e( (v|version )?1 0)?
wxwindows | wxwindows | wxwindows library licen[sc]e( (v|version )?3 1)?
xfree86 | xfree86 | xfree86 licen[sc]e( (v|version )?1 1)?
xnet | x net | x net licen[sc]e
ypl-1.1 | yahoo | yahoo public licen[sc]e( (v|version )?1 [01])?
zend-2 | zend | zend (engine )?licen[sc]e( (v|version )?2 0)?
zimbra | zimbra | zimbra public licen[sc]e( (v|version )?1 [34])?
zpl-2.1 | zope | zope public licen[sc]e( (v|version )?[12] [01])?
"""

#: Ways to name a licence by its identifier: the words before it, a keyword, and how sure a detection is.
TAGS = (("spdx license identifier", "spdx", 1.0), ("license", "license", 0.9))


@dataclass(frozen=True)
class Rule:
    priority: int
    label: str
    keyword: str
    pattern: str
    sureness: float


def rules() -> list[Rule]:
    """Three rules for each licence: its identifier in a header tag, after ``license``, and its wording; then the further wordings."""
    found = []
    for line in LICENCES.strip().splitlines():
        label, identifier, keyword, wording = line.split(" | ")
        label = label.removesuffix("-text")
        for words, tag_keyword, sureness in TAGS:
            found.append(Rule(len(found), label, tag_keyword, f" {words} {identifier}(?= )", sureness))
        found.append(Rule(len(found), label, keyword, f" (?:{wording})(?= )", 0.8))
    for line in WORDINGS.strip().splitlines():
        label, keyword, wording = line.split(" | ")
        found.append(Rule(len(found), label, keyword, f" (?:{wording})(?= )", 0.8))
    return found
