"""License signature definitions, ordered from specific to general.

Patterns are Java regular expressions applied to normalised text: lowercase words without punctuation, separated by
single spaces, so "GPL-2.0" becomes `gpl 2 0`. A pattern matches whole words, and every match must contain one of the
signature's keywords. Labels are lowercase SPDX short identifiers where available.
"""

from dataclasses import dataclass
from enum import IntEnum


class SignatureType(IntEnum):
    """The kind of text a signature matches. The enum value is its priority."""

    MENTION = 1
    NAME = 2
    NOTICE = 3
    WORDING = 4

    @property
    def score(self) -> float:
        return {"MENTION": 0.4, "NAME": 0.7, "NOTICE": 0.9, "WORDING": 1.0}[self.name]


@dataclass(frozen=True)
class Signature:
    label: str
    evidence: SignatureType
    keywords: tuple[str, ...]
    pattern: str


def _build_signatures(
    signature_type: SignatureType, *rows: tuple[str, str, str]
) -> tuple[Signature, ...]:
    return tuple(
        Signature(label, signature_type, tuple(keywords.split()), pattern)
        for label, keywords, pattern in rows
    )


_LICENSE = "licen[sc]e"
_PUBLIC = f"public {_LICENSE}"
_VERSION = "(?:version |ver |v ?)?"
_UNDER = "(?:(?:licen[sc]ed|released|distributed|published|available|provided) )?under (?:the terms of )?(?:the |an? )?"
_GPL = f"(?:gnu )?general {_PUBLIC}(?: gpl)?"
_LGPL = f"(?:gnu )?(?:lesser|library) general {_PUBLIC}(?: lgpl)?"
_AGPL = f"(?:gnu )?affero general {_PUBLIC}(?: agpl)?"
_FSF = "(?:as published by the free software foundation (?:either )?)?"
_OR_LATER = f"(?:of the {_LICENSE} )?or (?:at your option )?(?:any )?(?:later|newer)(?: version)?"
_SPDX_TAG = "spdx license identifier"

# Basic phrases for the three most common licenses. Reports count these wherever they occur.
BASE_SIGNATURES = (
    *_build_signatures(SignatureType.NOTICE, ("mit", "mit", "under the mit license")),
    *_build_signatures(
        SignatureType.NAME,
        ("apache-2", "apache", "apache license version 2"),
        ("cc-by-nc", "cc", "cc by nc"),
    ),
)

# Excerpts from the license texts themselves.
_WORDING_SIGNATURES = _build_signatures(
    SignatureType.WORDING,
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "portions",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "bsl-1.0",
        "hereby",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "ofl-1.1",
        "hereby",
        "hereby granted free of charge to any person obtaining a copy of the font software",
    ),
    (
        "unicode",
        "obtaining",
        "free of charge to any person obtaining a copy of (?:the unicode )?data files",
    ),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "isc",
        "hereby",
        "for any purpose with or without fee is hereby granted provided that the above copyright",
    ),
    (
        "0bsd",
        "hereby",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "hpnd",
        "hereby",
        "its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "bsd-4-clause",
        "redistribution",
        "redistribution and use in source .{0,700} all advertising materials",
    ),
    (
        "bsd-3-clause",
        "redistribution",
        "redistribution and use in source (?:(?!advertising).){0,700} neither the name",
    ),
    (
        "bsd-2-clause",
        "redistribution",
        "redistribution and use in source and binary .{0,400} in binary form must",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    (
        "apache-2",
        "apache",
        f"licensed to the apache software foundation asf under one or more contributor {_LICENSE}",
    ),
    (
        "apache-1.1",
        "apache",
        "the names? apache and apache software foundation must not be used",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "waived",
        "(?:has|have) waived all copyright and related or neighbou?ring rights",
    ),
    (
        "cc-pdm-1.0",
        "restrictions",
        "(?:is|as being) free of known (?:copyright )?restrictions",
    ),
    (
        "beerware",
        "beer",
        "you think this stuff is worth it you can buy me a beer in return",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsful",
        "unlimited",
        "the free software foundation gives unlimited permission to copy",
    ),
    ("gpl-3.0", "copyleft", f"the gnu general {_PUBLIC} is a free copyleft {_LICENSE}"),
    (
        "agpl-3.0",
        "copyleft",
        f"the gnu affero general {_PUBLIC} is a free copyleft {_LICENSE}",
    ),
    (
        "gfdl",
        "invariant",
        "with no invariant sections no front cover texts and no back cover texts",
    ),
    (
        "mpl-2.0",
        "mozilla",
        f"this source code form is subject to the terms of the mozilla {_PUBLIC} {_VERSION}2 0",
    ),
    (
        "mpl-2.0-no-copyleft-exception",
        "incompatible",
        "this source code form is incompatible with secondary licenses",
    ),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("libpng", "png", "the png reference library is supplied as is"),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    (
        "artistic-1.0-perl",
        "perl",
        "under the same terms as (?:the )?perl(?: 5 programming language system)? itself",
    ),
    (
        "tcl",
        "hereby",
        "the authors hereby grant permission to use copy modify distribute and license this software",
    ),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument is retained",
    ),
    (
        "us-government-work",
        "government",
        "work of the (?:u s|us|united states) (?:federal )?government",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:publication|book|work|document|website) may be reproduced",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "proprietary",
        "copying",
        "unauthori[sz]ed copying of this (?:file|software|work)(?: via any medium)? is",
    ),
)

# License notices, SPDX tags and URLs that declare a work's license.
_NOTICE_SIGNATURES = _build_signatures(
    SignatureType.NOTICE,
    ("mit-0", "spdx", f"{_SPDX_TAG} mit 0"),
    ("mit", "spdx", f"{_SPDX_TAG} mit"),
    ("isc", "spdx", f"{_SPDX_TAG} isc"),
    ("zlib", "spdx", f"{_SPDX_TAG} zlib"),
    ("x11", "spdx", f"{_SPDX_TAG} x11"),
    ("curl", "spdx", f"{_SPDX_TAG} curl"),
    ("ncsa", "spdx", f"{_SPDX_TAG} ncsa"),
    ("postgresql", "spdx", f"{_SPDX_TAG} postgresql"),
    ("apache-2", "spdx", f"{_SPDX_TAG} apache 2 0"),
    ("custom", "spdx", f"{_SPDX_TAG} licenseref"),
    ("mit", "license licence", f"{_UNDER}(?:mit|expat) {_LICENSE}"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("mit", "lizenz", "unter der mit lizenz"),
    ("mit", "licence", "sous (?:la )?licence mit"),
    ("mit", "licencia", "bajo (?:la )?licencia mit"),
    (
        "apache-2",
        "apache",
        f"{_UNDER}apache (?:software )?(?:{_LICENSE} )?{_VERSION}2(?: 0)?(?: {_LICENSE})?",
    ),
    ("apache-2", "apache", "apache org licenses license 2 0"),
    ("apache-2", "apache", f"unter der apache lizenz {_VERSION}2(?: 0)?"),
    (
        "apache-2",
        "apache",
        f"(?:sous|bajo) (?:la )?licenc(?:e|ia) apache {_VERSION}2(?: 0)?",
    ),
    ("isc", "isc", f"{_UNDER}isc {_LICENSE}"),
    ("zlib", "zlib", f"{_UNDER}zlib(?: libpng)? {_LICENSE}"),
    ("unlicense", "unlicense", f"{_UNDER}unlicense|unlicense org"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl(?: 1 0)?"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by(?: 1 0)?"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl(?: 1 0)?"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero(?: 1 0)?"),
    ("cc-pdm-1.0", "creativecommons", "creativecommons org publicdomain mark(?: 1 0)?"),
    ("agpl-3.0-or-later", "affero", f"{_AGPL} {_FSF}{_VERSION}3(?: 0)? {_OR_LATER}"),
    (
        "lgpl-3.0-or-later",
        "lesser library",
        f"{_LGPL} {_FSF}{_VERSION}3(?: 0)? {_OR_LATER}",
    ),
    ("lgpl-2.1-or-later", "lesser library", f"{_LGPL} {_FSF}{_VERSION}2 1 {_OR_LATER}"),
    (
        "lgpl-2.0-or-later",
        "lesser library",
        f"{_LGPL} {_FSF}{_VERSION}2(?: 0)? {_OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "license licence",
        f"{_GPL} {_FSF}{_VERSION}3(?: 0)? {_OR_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        "license licence",
        f"{_GPL} {_FSF}{_VERSION}2(?: 0)? {_OR_LATER}",
    ),
    (
        "gpl-1.0-or-later",
        "license licence",
        f"{_GPL} {_FSF}{_VERSION}1(?: 0)? {_OR_LATER}",
    ),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|put) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|code|software|image|text|document) is in the public domain",
    ),
    (
        "non-commercial",
        "commercial noncommercial",
        "for (?:personal )?non ?commercial (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "(?:not for|may not be used for) commercial (?:use|purposes)",
    ),
    (
        "research-only",
        "purposes",
        "for (?:research|academic|educational) purposes only",
    ),
    (
        "no-redistribution",
        "redistribute",
        "(?:do|may|must|shall) not (?:copy or )?redistribute",
    ),
    (
        "no-ai-training",
        "train",
        "not (?:to )?be used to train (?:ai|artificial intelligence|machine learning)",
    ),
    (
        "no-ai-training",
        "mining",
        "rights (?:are )?reserved including (?:those )?for text and data mining",
    ),
    (
        "proprietary",
        "confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "prior",
        "(?:reproduced|copied|distributed) without (?:the )?prior written (?:permission|consent)",
    ),
)

# Names and short identifiers of a specific license or version.
_NAME_SIGNATURES = _build_signatures(
    SignatureType.NAME,
    ("agpl-3.0", "affero", f"{_AGPL} {_FSF}{_VERSION}3(?: 0)?"),
    ("agpl-1.0", "affero", f"{_AGPL} {_VERSION}1(?: 0)?"),
    ("lgpl-3.0", "lesser library", f"{_LGPL} {_FSF}{_VERSION}3(?: 0)?"),
    ("lgpl-2.1", "lesser library", f"{_LGPL} {_FSF}{_VERSION}2 1"),
    ("lgpl-2.0", "lesser library", f"{_LGPL} {_FSF}{_VERSION}2(?: 0)?"),
    (
        "gpl-3.0",
        "license licence",
        f"{_GPL} {_FSF}{_VERSION}3(?: 0)?|version 3 of the {_GPL}",
    ),
    (
        "gpl-2.0",
        "license licence",
        f"{_GPL} {_FSF}{_VERSION}2(?: 0)?|version 2 of the {_GPL}",
    ),
    ("gpl-1.0", "license licence", f"{_GPL} {_FSF}{_VERSION}1(?: 0)?"),
    (
        "agpl-3.0-or-later",
        "agpl agplv3",
        f"(?:gnu )?(?:agpl {_VERSION}|agplv)3(?: 0)? {_OR_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "lgpl lgplv3",
        f"(?:gnu )?(?:lgpl {_VERSION}|lgplv)3(?: 0)? {_OR_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        "lgpl lgplv2",
        f"(?:gnu )?(?:lgpl {_VERSION}|lgplv)2 1 {_OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "gpl gplv3",
        f"(?:gnu )?(?:gpl {_VERSION}|gplv)3(?: 0)? {_OR_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        "gpl gplv2",
        f"(?:gnu )?(?:gpl {_VERSION}|gplv)2(?: 0)? {_OR_LATER}",
    ),
    ("agpl-3.0", "agpl agplv3 agpl3", f"(?:gnu )?(?:agpl {_VERSION}|agplv?)3(?: 0)?"),
    ("lgpl-3.0", "lgpl lgplv3 lgpl3", f"(?:gnu )?(?:lgpl {_VERSION}|lgplv?)3(?: 0)?"),
    ("lgpl-2.1", "lgpl lgplv2 lgpl2", f"(?:gnu )?(?:lgpl {_VERSION}|lgplv?)2 1"),
    ("lgpl-2.0", "lgpl lgplv2 lgpl2", f"(?:gnu )?(?:lgpl {_VERSION}|lgplv?)2(?: 0)?"),
    ("gpl-3.0", "gpl gplv3 gpl3", f"(?:gnu )?(?:gpl {_VERSION}|gplv?)3(?: 0)?"),
    ("gpl-2.0", "gpl gplv2 gpl2", f"(?:gnu )?(?:gpl {_VERSION}|gplv?)2(?: 0)?"),
    (
        "gfdl-1.3",
        "gfdl gnu",
        f"(?:gfdl|gnu free documentation {_LICENSE}) {_VERSION}1 3",
    ),
    (
        "gfdl-1.2",
        "gfdl gnu",
        f"(?:gfdl|gnu free documentation {_LICENSE}) {_VERSION}1 2",
    ),
    (
        "gfdl-1.1",
        "gfdl gnu",
        f"(?:gfdl|gnu free documentation {_LICENSE}) {_VERSION}1 1",
    ),
    ("classpath-exception-2.0", "classpath", "classpath exception"),
    ("gcc-exception-3.1", "gcc", "gcc (?:runtime library )?exception"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("linux-syscall-note", "syscall", "with linux syscall note"),
    (
        "apache-2",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION}2(?: 0)?|apache {_VERSION}2(?: 0)? {_LICENSE}",
    ),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}1 1"),
    ("apache-1.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}1 0"),
    ("mit-0", "attribution", f"mit no attribution(?: {_LICENSE})?"),
    ("mit", "license licence licensed", f"(?:mit|expat) (?:{_LICENSE}|licensed)"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:(?:4|four) clause|original) bsd)(?: {_LICENSE})?",
    ),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-2-clause-patent", "bsd", "bsd (?:2 clause )?(?:plus )?patent"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "bsd freebsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    ("bsd-1-clause", "bsd", "bsd (?:1|one) clause"),
    ("0bsd", "bsd 0bsd", f"(?:0bsd|bsd zero clause|zero clause bsd)(?: {_LICENSE})?"),
    ("mpl-2.0", "mozilla mpl", f"(?:mozilla {_PUBLIC}|mpl) {_VERSION}2(?: 0)?"),
    ("mpl-1.1", "mozilla mpl", f"(?:mozilla {_PUBLIC}|mpl) {_VERSION}1 1"),
    ("mpl-1.0", "mozilla mpl", f"(?:mozilla {_PUBLIC}|mpl) {_VERSION}1 0"),
    ("npl-1.1", "netscape npl", f"(?:netscape {_PUBLIC}|npl) {_VERSION}1 1"),
    ("epl-2.0", "eclipse epl", f"(?:eclipse {_PUBLIC}|epl) {_VERSION}2 0"),
    ("epl-1.0", "eclipse epl", f"(?:eclipse {_PUBLIC}|epl) {_VERSION}1 0"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl-1.0", "license licence cpl", f"common {_PUBLIC}|cpl {_VERSION}1 0"),
    ("ipl-1.0", "ibm", f"ibm {_PUBLIC}"),
    (
        "cddl-1.1",
        "distribution cddl",
        f"(?:common development and distribution {_LICENSE}|cddl) {_VERSION}1 1",
    ),
    (
        "cddl-1.0",
        "distribution cddl",
        f"(?:common development and distribution {_LICENSE}|cddl) {_VERSION}1 0",
    ),
    (
        "cpal-1.0",
        "attribution cpal",
        f"common public attribution {_LICENSE}|cpal {_VERSION}1 0",
    ),
    (
        "eupl-1.2",
        "union eupl",
        f"(?:european union {_PUBLIC}(?: eupl)?|eupl) {_VERSION}1 2",
    ),
    (
        "eupl-1.1",
        "union eupl",
        f"(?:european union {_PUBLIC}(?: eupl)?|eupl) {_VERSION}1 1",
    ),
    ("cecill-2.1", "cecill", f"cecill (?:{_LICENSE} )?{_VERSION}2 1"),
    ("cecill-2.0", "cecill", f"cecill (?:{_LICENSE} )?{_VERSION}2(?: 0)?"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("artistic-2.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION}2 0"),
    ("artistic-1.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION}1 0"),
    ("clartistic", "artistic", f"clarified artistic {_LICENSE}"),
    ("afl-3.0", "academic afl", f"(?:academic free {_LICENSE}|afl) {_VERSION}3 0"),
    ("afl-2.1", "academic afl", f"(?:academic free {_LICENSE}|afl) {_VERSION}2 1"),
    (
        "osl-3.0",
        "license licence osl",
        f"(?:open software {_LICENSE}|osl) {_VERSION}3 0",
    ),
    (
        "osl-2.1",
        "license licence osl",
        f"(?:open software {_LICENSE}|osl) {_VERSION}2 1",
    ),
    (
        "ecl-2.0",
        "educational ecl",
        f"(?:educational community {_LICENSE}|ecl) {_VERSION}2 0",
    ),
    ("efl-2.0", "eiffel", f"eiffel forum {_LICENSE} {_VERSION}2(?: 0)?"),
    ("bsl-1.0", "boost bsl", f"boost software {_LICENSE}|bsl 1 0"),
    ("busl-1.1", "business busl", f"business source {_LICENSE}|busl 1 1"),
    ("sspl-1.0", "server sspl", f"server side {_PUBLIC}|sspl {_VERSION}1(?: 0)?"),
    ("elastic-2.0", "elastic elv2", f"elastic (?:{_LICENSE} )?{_VERSION}2 0|elv2"),
    ("fsl-1.1", "functional fsl", f"functional source {_LICENSE}|fsl 1 1"),
    ("commons-clause", "commons", f"commons clause(?: {_LICENSE} condition)?"),
    ("polyform-noncommercial-1.0.0", "polyform", "polyform non ?commercial"),
    ("polyform-small-business-1.0.0", "polyform", "polyform small business"),
    ("parity-7.0.0", "parity", f"parity (?:{_PUBLIC} )?7 0 0"),
    ("blueoak-1.0.0", "oak blueoak", f"blue oak model {_LICENSE}|blueoak 1 0 0"),
    ("hippocratic-2.1", "hippocratic", f"hippocratic (?:{_LICENSE} )?{_VERSION}2 1"),
    ("ms-pl", "microsoft pl", f"microsoft {_PUBLIC}|ms pl"),
    ("ms-rl", "microsoft rl", f"microsoft reciprocal {_LICENSE}|ms rl"),
    (
        "apsl-2.0",
        "apple apsl",
        f"(?:apple public source {_LICENSE}|apsl) {_VERSION}2 0",
    ),
    ("upl-1.0", "permissive upl", f"universal permissive {_LICENSE}|upl 1 0"),
    ("spl-1.0", "sun", f"sun {_PUBLIC}"),
    ("sissl", "sun sissl", f"sun industry standards source {_LICENSE}|sissl"),
    ("qpl-1.0", "q qpl", f"q {_PUBLIC}|qpl 1 0"),
    ("rpl-1.5", "reciprocal rpl", f"(?:reciprocal {_PUBLIC}|rpl) {_VERSION}1 5"),
    ("rpsl-1.0", "realnetworks", f"realnetworks public source {_LICENSE}"),
    ("lpl-1.02", "lucent", f"lucent {_PUBLIC} {_VERSION}1 02"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("ncsa", "ncsa", f"(?:university of illinois )?ncsa (?:open source )?{_LICENSE}"),
    (
        "mulanpsl-2.0",
        "mulan mulanpsl",
        f"(?:mulan permissive software {_LICENSE}|mulan ?psl) {_VERSION}2(?: 0)?",
    ),
    ("psf-2.0", "python psf", f"(?:python software foundation|psf) {_LICENSE}|psf 2 0"),
    (
        "php-3.01",
        "php",
        f"php {_LICENSE} {_VERSION}3 01|version 3 01 of the php {_LICENSE}",
    ),
    ("zend-2.0", "zend", f"zend (?:engine )?{_LICENSE}"),
    ("zpl-2.1", "zope zpl", f"(?:zope {_PUBLIC}(?: zpl)?|zpl) {_VERSION}2 1"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("erlpl-1.1", "erlang", f"erlang {_PUBLIC}"),
    (
        "lppl-1.3c",
        "latex lppl",
        f"(?:latex project {_PUBLIC}|lppl) (?:either )?{_VERSION}1 3c?",
    ),
    ("oldap-2.8", "openldap", f"openldap {_PUBLIC} {_VERSION}2 8"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("imagemagick", "imagemagick", f"imagemagick {_LICENSE}"),
    ("icu", "icu", f"icu {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("x11", "x11", f"(?:mit )?x11 {_LICENSE}"),
    ("zlib", "zlib", f"zlib(?: libpng)? {_LICENSE}"),
    ("wxwindows", "wxwindows", f"wxwindows (?:library )?{_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software (?:and document )?|document )?(?:notice and )?{_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("miros", "miros", f"miros {_LICENSE}"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware beer", f"beer ?ware {_LICENSE}"),
    ("unlicense", "unlicense", "(?:the|identifier) unlicense"),
    ("ofl-1.1", "font ofl", f"(?:(?:sil )?open font {_LICENSE}|ofl) {_VERSION}1 1"),
    ("ipa", "ipa", f"ipa font {_LICENSE}"),
    ("ubuntu-font-1.0", "ubuntu", f"ubuntu font {_LICENSE}"),
    ("cern-ohl-s-2.0", "cern", f"cern ohl s {_VERSION}2(?: 0)?"),
    ("cern-ohl-w-2.0", "cern", f"cern ohl w {_VERSION}2(?: 0)?"),
    ("cern-ohl-p-2.0", "cern", f"cern ohl p {_VERSION}2(?: 0)?"),
    ("tapr-ohl-1.0", "tapr", f"tapr (?:open hardware {_LICENSE}|ohl)"),
    ("odbl-1.0", "database odbl", f"open database {_LICENSE}|odbl"),
    ("odc-by-1.0", "commons odc", f"open data commons attribution {_LICENSE}|odc by"),
    (
        "pddl-1.0",
        "dedication pddl",
        f"public domain dedication (?:and )?{_LICENSE}|pddl 1 0",
    ),
    (
        "cdla-permissive",
        "permissive",
        "(?:community data license agreement|cdla) permissive",
    ),
    (
        "cdla-sharing-1.0",
        "sharing",
        "(?:community data license agreement|cdla) sharing",
    ),
    ("c-uda-1.0", "computational", "computational use of data agreement"),
    (
        "ogl-uk-3.0",
        "government ogl",
        f"(?:open government {_LICENSE}|ogl(?: uk)?) {_VERSION}3(?: 0)?",
    ),
    (
        "ogl-uk-2.0",
        "government ogl",
        f"(?:open government {_LICENSE}|ogl(?: uk)?) {_VERSION}2(?: 0)?",
    ),
    ("ogl-canada-2.0", "canada", f"(?:open government {_LICENSE}|ogl) canada"),
    (
        "etalab-2.0",
        "ouverte etalab",
        f"(?:licence ouverte(?: open licence)?|etalab) {_VERSION}2 0",
    ),
    (
        "dl-de-by-2.0",
        "datenlizenz dl",
        "datenlizenz deutschland (?:– )?namensnennung|dl de by 2 0",
    ),
    (
        "dl-de-zero-2.0",
        "datenlizenz dl",
        "datenlizenz deutschland (?:– )?zero|dl de zero 2 0",
    ),
    ("nlod", "norwegian nlod", f"norwegian {_LICENSE} for open government data|nlod"),
    ("lal", "art", f"licence art libre|free art {_LICENSE}"),
    ("opubl-1.0", "publication", f"open publication {_LICENSE}"),
    ("open-game", "game", f"open game {_LICENSE}"),
    ("project-gutenberg", "gutenberg", f"project gutenberg(?: tm)? {_LICENSE}"),
    (
        "openrail",
        "openrail rail",
        "(?:creativeml|bigscience|bigcode) open ?rail(?: m)?",
    ),
    (
        "cc0-1.0",
        "cc0 commons",
        "(?:creative commons zero|cc0)(?: v?1 0)?(?: universal)?(?: public domain dedication)?",
    ),
    ("cc-pdm-1.0", "domain", "public domain mark(?: 1 0)?"),
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    (
        "all-rights-reserved",
        "vorbehalten",
        "alle rechte (?:sind |bleiben )?vorbehalten",
    ),
    (
        "all-rights-reserved",
        "droits",
        "tous (?:les )?droits (?:sont )?r[eéÉ]serv[eéÉ]s",
    ),
    (
        "all-rights-reserved",
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
)

# Unversioned license families and standalone copyright statements.
_MENTION_SIGNATURES = _build_signatures(
    SignatureType.MENTION,
    ("agpl", "affero agpl", f"{_AGPL}|(?:gnu )?(?:agpl|affero gpl)"),
    ("lgpl", "lesser library lgpl", f"{_LGPL}|(?:gnu )?(?:lgpl|lesser gpl)"),
    ("gpl", "license licence gpl", f"{_GPL}|gnu {_PUBLIC}|(?:gnu )?gpl"),
    ("gfdl", "gfdl gnu", f"gnu free documentation {_LICENSE}|gnu fdl|gfdl"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?(?:{_LICENSE}|licensed)"),
    ("mpl", "mozilla", f"mozilla {_PUBLIC}"),
    ("epl", "eclipse", f"eclipse {_PUBLIC}"),
    (
        "cddl",
        "distribution cddl",
        f"common development and distribution {_LICENSE}|cddl",
    ),
    ("eupl", "union eupl", f"european union {_PUBLIC}|eupl"),
    ("cecill", "cecill", "cecill"),
    ("artistic", "artistic", f"(?:perl|under the) artistic {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("lppl", "latex lppl", f"latex project {_PUBLIC}|lppl"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("cern-ohl", "cern", f"cern (?:open hardware {_LICENSE}|ohl)"),
    (
        "creative-commons",
        "commons",
        f"creative commons (?:{_LICENSE}|lizenz)|licenc(?:e|ia) creative commons",
    ),
    ("creative-commons", "reserved", "some rights reserved"),
    ("eula", "agreement eula", f"end user {_LICENSE} agreement|eula"),
    ("copyright", "copyright", "copyright (?:c |© ?)?(?:19|20)[0-9][0-9]"),
)

# Each combination of Creative Commons code and version gets three signatures: URL, full name and abbreviation.
_CC_CONDITIONS = {
    "nc": "non ?commercial",
    "nd": "no ?deriv(?:s|atives|ative works)",
    "sa": "share ?alike",
}
_CC_CODES = ("by nc nd", "by nc sa", "by nc", "by nd", "by sa", "by")
_CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0", "1.0", "")


def _build_cc_signatures(code: str, version: str) -> tuple[Signature, ...]:
    label = "-".join(["cc", *code.split(), *version.split()])
    normalised_version = version.replace(".", " ")
    name_pattern = " ".join(
        [
            "creative commons attribution",
            *(_CC_CONDITIONS[part] for part in code.split()[1:]),
        ]
    )
    version_suffix = (
        f" (?:{_LICENSE} )?{_VERSION}{normalised_version}" if version else ""
    )
    url_pattern = f"creativecommons org licenses {code} {normalised_version}".strip()
    return (
        Signature(label, SignatureType.NOTICE, ("creativecommons",), url_pattern),
        Signature(
            label, SignatureType.NAME, ("attribution",), name_pattern + version_suffix
        ),
        Signature(
            label,
            SignatureType.NAME,
            ("cc", "commons"),
            f"(?:cc|creative commons) {code}{version_suffix}",
        ),
    )


SIGNATURES = (
    *BASE_SIGNATURES,
    *_WORDING_SIGNATURES,
    *_NOTICE_SIGNATURES,
    *(
        signature
        for code in _CC_CODES
        for version in _CC_VERSIONS
        for signature in _build_cc_signatures(code, version)
    ),
    *_NAME_SIGNATURES,
    *_MENTION_SIGNATURES,
)
