"""License scan: which licenses a document names, how often and where.

The text is reduced to its words (ASCII letters, digits and all non-ASCII
characters, with A-Z lower-cased) joined by single spaces.  Two scans read it:

* Four base phrases are found at every place where their words stand
  consecutively, with the position of the first and last of them.
* Signature rules name licenses more exactly.  They know the sentences of the
  common license texts, the SPDX identifiers (in an identifier line or after
  words like "licensed under"), and the names of license families with their
  versions, with or without such words before them.  A rule runs only if its
  keyword is in the text.  Rules are tried from the most to the
  least specific, and a match claims its words, so that a shorter or weaker
  detection inside the same words ("general public license" within "lesser
  general public license") is suppressed.

Everything is built from Spark's own column functions.  Texts without any
license keyword skip both scans.

Null and empty texts have no words, no places, empty labels and score 0.
Repeated rows are scanned on their own, and other columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label, keyword that must occur, name, versions.  Words are separated by one
# space and punctuation is gone: "CC BY-SA 4.0" reads "cc by sa 4 0".
FAMILIES = [
    ("agpl", "affero general public licen", "(?:gnu )?affero general public licen[cs]e", ("1 0", "3 0", "3")),
    ("agpl", "agpl", "(?:gnu )?agpl", ("1 0", "3 0", "3")),
    ("lgpl", "general public licen", "(?:gnu )?(?:lesser|library) general public licen[cs]e", ("2 0", "2 1", "3 0", "2", "3")),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", ("2 0", "2 1", "3 0", "2", "3")),
    ("gpl", "general public licen", "(?:gnu )?general public licen[cs]e", ("1 0", "2 0", "3 0", "1", "2", "3")),
    ("gpl", "gpl", "(?:gnu )?gpl", ("1 0", "2 0", "3 0", "1", "2", "3")),
    ("gfdl", "free documentation licen", "(?:gnu )?free documentation licen[cs]e", ("1 1", "1 2", "1 3")),
    ("apache", "apache", "apache(?: software)?(?: licen[cs]e)?", ("1 0", "1 1", "2 0", "2")),
    ("mit-0", "mit no attribution", "mit no attribution(?: licen[cs]e)?", ()),
    ("mit", "licen", "(?:mit|expat|mit x11)(?: style)? licen[cs]e", ()),
    ("x11", "x11 licen", "x11 licen[cs]e", ()),
    ("bsd-4-clause", "bsd", "(?:4|four) clause bsd(?: licen[cs]e)?|original bsd licen[cs]e|bsd 4 clause(?: licen[cs]e)?", ()),
    ("bsd-3-clause", "bsd", "(?:3|three) clause bsd(?: licen[cs]e)?|(?:new|modified|revised) bsd licen[cs]e|bsd 3 clause(?: licen[cs]e)?", ()),
    ("bsd-2-clause", "bsd", "(?:2|two) clause bsd(?: licen[cs]e)?|(?:simplified|freebsd) bsd licen[cs]e|bsd 2 clause(?: licen[cs]e)?", ()),
    ("0bsd", "bsd", "(?:0|zero) clause bsd(?: licen[cs]e)?|0bsd", ()),
    ("bsd", "bsd", "bsd(?: style)? licen[cs]e", ()),
    ("isc", "isc licen", "isc licen[cs]e", ()),
    ("mpl", "mozilla public licen", "mozilla public licen[cs]e", ("1 0", "1 1", "2 0")),
    ("mpl", "mpl", "mpl", ("1 0", "1 1", "2 0")),
    ("epl", "eclipse public licen", "eclipse public licen[cs]e", ("1 0", "2 0")),
    ("edl", "eclipse distribution licen", "eclipse distribution licen[cs]e", ("1 0",)),
    ("cddl", "common development and distribution licen", "common development and distribution licen[cs]e", ("1 0", "1 1")),
    ("cpl", "common public licen", "common public licen[cs]e", ("1 0",)),
    ("cpal", "common public attribution licen", "common public attribution licen[cs]e", ("1 0",)),
    ("eupl", "european union public licen", "european union public licen[cs]e", ("1 0", "1 1", "1 2")),
    ("cecill", "cecill", "cecill(?: free software)?(?: licen[cs]e)?", ("1 0", "1 1", "2 0", "2 1")),
    ("artistic", "artistic licen", "(?:clarified )?artistic licen[cs]e", ("1 0", "2 0", "2")),
    ("bsl", "boost software licen", "boost software licen[cs]e", ("1 0",)),
    ("busl", "business source licen", "business source licen[cs]e", ("1 0", "1 1")),
    ("sspl", "server side public licen", "server side public licen[cs]e", ("1", "1 0")),
    ("elastic", "elastic licen", "elastic licen[cs]e", ("1 0", "2 0")),
    ("ms-pl", "microsoft public licen", "microsoft public licen[cs]e", ()),
    ("ms-rl", "microsoft reciprocal licen", "microsoft reciprocal licen[cs]e", ()),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e", ()),
    ("unlicense", "unlicense", "(?:the )?unlicense", ()),
    ("wtfpl", "wtfpl", "wtfpl", ("1", "2")),
    ("psf", "python software foundation licen", "python software foundation licen[cs]e", ("2", "2 0")),
    ("php", "php licen", "php licen[cs]e", ("3 0", "3 01")),
    ("ruby", "ruby licen", "ruby licen[cs]e", ()),
    ("openssl", "openssl licen", "openssl licen[cs]e", ()),
    ("ofl", "open font licen", "(?:sil )?open font licen[cs]e", ("1 0", "1 1")),
    ("osl", "open software licen", "open software licen[cs]e", ("1 0", "2 0", "2 1", "3 0")),
    ("afl", "academic free licen", "academic free licen[cs]e", ("1 1", "1 2", "2 0", "2 1", "3 0")),
    ("ecl", "educational community licen", "educational community licen[cs]e", ("1 0", "2 0")),
    ("upl", "universal permissive licen", "universal permissive licen[cs]e", ("1 0",)),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)? licen[cs]e", ()),
    ("postgresql", "postgresql licen", "postgresql licen[cs]e", ()),
    ("mulan-psl", "mulan permissive software licen", "mulan permissive software licen[cs]e", ("1", "2")),
    ("odbl", "database licen", "open (?:data commons )?(?:open )?database licen[cs]e", ("1 0",)),
    ("odc-by", "open data commons attribution licen", "open data commons attribution licen[cs]e", ("1 0",)),
    ("pddl", "public domain dedication", "(?:open data commons )?public domain dedication(?: and)? licen[cs]e", ("1 0",)),
    ("cc0", "cc0", "cc0", ("1 0",)),
    ("cc0", "public domain dedication", "creative commons(?: zero)? public domain dedication", ("1 0",)),
    ("cc-by-nc-nd", "cc by", "cc by nc nd", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc-sa", "cc by", "cc by nc sa", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc", "cc by", "cc by nc", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nd", "cc by", "cc by nd", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-sa", "cc by", "cc by sa", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by", "cc by", "cc by", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc-nd", "creative commons", "creative commons attribution non ?commercial no ?deriv(?:ative)?s", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc-sa", "creative commons", "creative commons attribution non ?commercial share ?alike", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc", "creative commons", "creative commons attribution non ?commercial", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nd", "creative commons", "creative commons attribution no ?deriv(?:ative)?s", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-sa", "creative commons", "creative commons attribution share ?alike", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by", "creative commons", "creative commons attribution", ("2 0", "2 5", "3 0", "4 0")),
    ("all-rights-reserved", "all rights reserved", "all rights reserved", ()),
    ("public-domain", "public domain", "(?:released|placed|dedicated) (?:in|into|to) the public domain", ()),
]

# Words before a name that make the mention a statement about this text.
GRANT = "under (?:the )?(?:terms of )?(?:the )?"
FORMS = [(f"(?:licen[cs]ed|released|distributed|available|published) {GRANT}", 0.9), ("", 0.6)]

# SPDX identifiers; in lower case they are the labels.
IDENTIFIERS = """
    0BSD AFL-1.1 AFL-1.2 AFL-2.0 AFL-2.1 AFL-3.0 AGPL-1.0 AGPL-3.0 Apache-1.0 Apache-1.1 Apache-2.0 APSL-2.0
    Artistic-1.0 Artistic-2.0 BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause BSD-3-Clause BSD-4-Clause BSL-1.0 BUSL-1.1
    CC0-1.0 CC-BY-1.0 CC-BY-2.0 CC-BY-2.5 CC-BY-3.0 CC-BY-4.0 CC-BY-NC-1.0 CC-BY-NC-2.0 CC-BY-NC-2.5 CC-BY-NC-3.0
    CC-BY-NC-4.0 CC-BY-NC-ND-2.0 CC-BY-NC-ND-2.5 CC-BY-NC-ND-3.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-2.0 CC-BY-NC-SA-2.5
    CC-BY-NC-SA-3.0 CC-BY-NC-SA-4.0 CC-BY-ND-2.0 CC-BY-ND-2.5 CC-BY-ND-3.0 CC-BY-ND-4.0 CC-BY-SA-1.0 CC-BY-SA-2.0
    CC-BY-SA-2.5 CC-BY-SA-3.0 CC-BY-SA-4.0 CDDL-1.0 CDDL-1.1 CDLA-Permissive-1.0 CDLA-Permissive-2.0 CDLA-Sharing-1.0
    CECILL-1.0 CECILL-1.1 CECILL-2.0 CECILL-2.1 CECILL-B CECILL-C CPAL-1.0 CPL-1.0 ECL-1.0 ECL-2.0 EFL-2.0 Elastic-2.0
    EPL-1.0 EPL-2.0 EUPL-1.0 EUPL-1.1 EUPL-1.2 GFDL-1.1 GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 HPND IPL-1.0 ISC
    LGPL-2.0 LGPL-2.1 LGPL-3.0 LPPL-1.3c MIT MIT-0 MPL-1.0 MPL-1.1 MPL-2.0 MS-PL MS-RL MulanPSL-1.0 MulanPSL-2.0 NCSA
    ODbL-1.0 ODC-By-1.0 OFL-1.0 OFL-1.1 OSL-1.0 OSL-2.0 OSL-2.1 OSL-3.0 PDDL-1.0 PSF-2.0 QPL-1.0 SSPL-1.0 Unlicense
    UPL-1.0 WTFPL Zlib ZPL-2.0 ZPL-2.1""".split()
# These are names of products too, so they count in identifier lines only.
PRODUCT_IDENTIFIERS = """
    curl FTL ICU IJG ImageMagick Intel JSON Libpng libtiff OpenSSL PHP-3.0 PHP-3.01 PostgreSQL Python-2.0 Ruby Sleepycat
    TCL Unicode-3.0 Vim W3C X11 Zend-2.0""".split()

# Label, keyword that must occur, sentence of the license text.  The first that matches claims its words.
FREE_OF_CHARGE = "permission is hereby granted free of charge"
COPY_OF_SOFTWARE = f"{FREE_OF_CHARGE} to any person obtaining a copy of this software and associated documentation files"
ANY_FEE = "permission to use copy modify (?:and |or )+distribute this software for any purpose with or without fee is hereby granted"
BINARY_FORMS = "redistribution and use in source and binary forms"
CONDITIONS = ".{0,1000}?"  # shorter than the whole text, so as not to reach into a next one
TEXTS = [
    ("bsl-1.0", "permission is hereby", f"{FREE_OF_CHARGE} to any person or organization"),
    ("ofl", "permission is hereby", f"{FREE_OF_CHARGE} to any person obtaining a copy of the font software"),
    ("ncsa", "permission is hereby", f"{COPY_OF_SOFTWARE} the software to deal with the software"),
    ("mit-0", "permission is hereby", f"{COPY_OF_SOFTWARE}.{{0,300}}? furnished to do so the software is provided"),
    ("mit", "permission is hereby", FREE_OF_CHARGE),
    ("0bsd", "fee is hereby", f"{ANY_FEE} the software is provided"),
    ("isc", "fee is hereby", ANY_FEE),
    ("postgresql", "agreement is hereby", "without fee and without a written agreement is hereby granted"),
    ("bsd-4-clause", "redistribution", f"{BINARY_FORMS}{CONDITIONS} all advertising materials mentioning features"),
    ("bsd-3-clause", "redistribution", f"{BINARY_FORMS}{CONDITIONS} endorse or promote products"),
    ("bsd-2-clause", "redistribution", f"{BINARY_FORMS}{CONDITIONS} in the documentation and or other materials"),
    ("bsd", "redistribution", BINARY_FORMS),
    ("zlib", "express or implied warranty", "this software is provided as is without any express or implied warranty"),
    ("unlicense", "free and unencumbered", "this is free and unencumbered software released into the public domain"),
    ("cc0", "related or neighboring", "waived all copyright and related or neighboring rights"),
    ("wtfpl", "do what the fuck", "do what the fuck you want to"),
]


def _plain_words(identifier: str) -> str:
    return identifier.lower().replace("-", " ").replace(".", " ")


def signature_rules() -> list[tuple[str, str, str, float]]:
    """All rules as (label, keyword, pattern, confidence), the most specific first.

    A match claims its words but those in the pattern's group.
    A family's order in the table decides between equally specific rules.
    """
    rules = [((-2, 0, 0, rank), (label, keyword, f"() {sentence}(?= )", 1.0)) for rank, (label, keyword, sentence) in enumerate(TEXTS)]
    for identifier in IDENTIFIERS + PRODUCT_IDENTIFIERS:
        label, words = identifier.lower(), _plain_words(identifier)
        # The line's first words stay unclaimed, for the other identifiers of "MIT OR Apache-2.0".
        line = "( spdx licen[cs]e identifier(?:(?: [^ ]+){1,12}? (?:or|and))?)"
        rules.append(((-1, -len(words), 0, 0), (label, f" {words} ", f"{line} {words}(?= )", 1.0)))
        if identifier in IDENTIFIERS:
            form, confidence = FORMS[0]
            rules.append(((1, 0, -confidence, len(FAMILIES) + 99 - len(words)), (label, f" {words} ", f"() {form}{words}(?= )", confidence)))
    for rank, (label, keyword, name, versions) in enumerate(FAMILIES):
        for form, confidence in FORMS:
            for version in versions:
                pattern = f"() {form}(?:{name})(?: v| version| licen[cs]e)* v?{version}(?: international)?(?= )"
                rules.append(((0, -len(version), -confidence, rank),
                              (f"{label}-{version.replace(' ', '.')}", keyword, pattern, confidence)))
            rules.append(((1, 0, -confidence, rank), (label, keyword, f"() {form}(?:{name})(?= )", confidence)))
    return [rule for _, rule in sorted(rules)]


def _names_a_license(text: Column) -> Column:
    """Cheap test that lets nearly all texts skip the scans, but none that a rule or base phrase matches.

    It looks for the last word of every keyword.  Very short words count only
    after the word before them, and identifiers only after a grant; identifier
    lines hold "license" anyway.
    """
    keywords = [*BASE_PHRASES, *(keyword for _, keyword, *_ in FAMILIES + TEXTS)]
    last = {keyword.split()[-1] for keyword in keywords}
    short = {keyword for keyword in keywords if len(keyword.split()[-1]) < 3}
    names = sorted({_plain_words(x).split()[0] for x in IDENTIFIERS})
    lower, gap = F.lower(text), f"{NOT_WORD}+"
    gate = lower.contains("under") & text.rlike(f"(?i){GRANT}(?:{'|'.join(names)})".replace(" ", gap))
    for phrase in sorted(short):
        gate = lower.contains(phrase.split()[0]) & text.rlike(f"(?i){phrase}".replace(" ", gap)) | gate
    for word in sorted(last - {phrase.split()[-1] for phrase in short}):
        if not any(other != word and other in word for other in last if len(other) > 2):
            gate = lower.contains(word) | gate
    return gate


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: word count, base places and labels, all labels and a confidence.

    ``score`` is the confidence of the strongest signature found, 0 without
    any.  ``n_signatures`` counts the distinct signature labels.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    gated = _names_a_license(text)
    words = docs.select(F.col(id_column).alias("doc_id"), gated.alias("gated"),
                        F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1)).alias("words"))
    plain = words.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.when(F.col("gated"), F.translate(F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")),
                                           UPPER, LOWER)).alias("plain"))
    phrase = " (?:" + "|".join(BASE_PHRASES) + ")(?= )"
    places = plain.select(
        "doc_id", "n_words", "plain",
        F.regexp_extract_all("plain", F.lit(f"({phrase})"), F.lit(1)).alias("found"),
        F.split("plain", phrase, -1).alias("between"))
    rules = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(keyword).alias("keyword"),
                               F.lit(pattern).alias("pattern"), F.lit(confidence).alias("confidence"))
                      for label, keyword, pattern, confidence in signature_rules()])

    def claim(state: Column, rule: Column) -> Column:
        return F.when(F.rlike(state["rest"], rule["pattern"]), F.struct(
            F.regexp_replace(state["rest"], rule["pattern"], F.lit("$1 |")).alias("rest"),
            F.array_union(state["labels"], F.array(rule["label"])).alias("labels"),
            F.greatest(state["score"], rule["confidence"]).alias("score"))).otherwise(state)

    start = F.struct(F.col("plain").alias("rest"), F.array().cast("array<string>").alias("labels"),
                     F.lit(0.0).alias("score"))
    signed = places.withColumn("signed", F.when(F.col("plain").isNotNull(), F.aggregate(
        F.filter(rules, lambda rule: F.contains(F.col("plain"), rule["keyword"])), start, claim)))
    n_base = F.coalesce(F.size("found"), F.lit(0))
    has_base = F.coalesce(F.size("found") > 0, F.lit(False))
    labels = F.create_map(*[F.lit(x) for phrase_label in BASE_PHRASES.items() for x in phrase_label])
    base = F.when(has_base, F.array_sort(F.array_distinct(
        F.transform("found", lambda x: F.element_at(labels, F.trim(x)))))).otherwise(F.array().cast("array<string>"))
    extra = F.coalesce(F.col("signed.labels"), F.array().cast("array<string>"))
    last = _spaces(F.col("plain")) - _spaces(F.element_at("between", -1)) - _spaces(F.element_at("found", -1))
    return signed.select(
        "doc_id", "n_words",
        F.when(has_base, n_base).otherwise(0).cast("long").alias("n_base"),
        F.when(has_base, _spaces(F.element_at("between", 1))).alias("first_word"),
        F.when(has_base, last).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, extra)), ",").alias("labels"),
        F.coalesce(F.col("signed.score"), F.lit(0.0)).alias("score"),
        F.size(extra).alias("n_signatures"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in every document."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
