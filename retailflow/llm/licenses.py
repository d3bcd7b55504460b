"""Find license names and notices in texts through ordered signature rules.

A text is read as lower-case words.  Each rule is a regular expression over
the words that begin at one place, and is tried only where its first one or two
words stand.  Texts that hold no rule's keyword, the longest word that the rule
cannot match without, are never searched.
At each place the first rule that matches wins, so rules stand in the order of
their priority: exact versions before whole families.

Detections overlap: "gnu lesser general public license" holds "general public
license".  A detection that lies within another one of at least its own rank
is left out.  Ranks are, from the strongest: a name that a notice such as
"licensed under the" introduces, a full name or address, a short name.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.rows import field

# Phrases that always count, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Words between a family's name and its version number.
_VERSION = "(license )?(version |v ?)?"

# Label, then patterns for full names, notices and addresses, then for short names.
_SINGLE = """
mit; mit licen[sc]e, mit style licen[sc]e, expat licen[sc]e, opensource org licenses? mit, permission is hereby granted free of charge to any person obtaining a copy of this software; mit licensed
mit-0; mit no attribution, opensource org licenses? mit 0; mit0
bsd-4-clause; bsd 4 clause, original bsd licen[sc]e, all advertising materials mentioning features or use of this software; 4 clause bsd
bsd-3-clause; bsd 3 clause, new bsd licen[sc]e, modified bsd licen[sc]e, revised bsd licen[sc]e, opensource org licenses? bsd 3 clause; 3 clause bsd
bsd-2-clause; bsd 2 clause, simplified bsd licen[sc]e, freebsd licen[sc]e, opensource org licenses? bsd 2 clause; 2 clause bsd
0bsd; bsd zero clause, zero clause bsd; 0bsd
bsd; bsd licen[sc]e, bsd style licen[sc]e, redistribution and use in source and binary forms with or without modification; bsd licensed
isc; isc licen[sc]e, permission to use copy modify and or distribute this software for any purpose with or without fee; isc licensed
zlib; zlib licen[sc]e, zlib libpng licen[sc]e, opensource org licenses? zlib; zlib licensed
unlicense; this is free and unencumbered software released into the public domain, unlicense org, the unlicense; unlicense
wtfpl; do what the fuck you want to public licen[sc]e; wtfpl
boost; boost software licen[sc]e, www boost org license 1 0; bsl 1 0
artistic; artistic licen[sc]e, perl artistic licen[sc]e, opensource org licenses? artistic; artistic 2 0
psf; python software foundation licen[sc]e, psf licen[sc]e; psf 2 0
postgresql; postgresql licen[sc]e, opensource org licenses? postgresql; postgresql licensed
openssl; openssl licen[sc]e, openssl toolkit licen[sc]e; openssl licensed
php; php licen[sc]e, www php net license; php 3 01
ruby; ruby licen[sc]e, ruby s licen[sc]e; ruby licensed
vim; vim licen[sc]e, vim charityware licen[sc]e; vim licensed
w3c; w3c software notice and licen[sc]e, w3c software and document, w3c licen[sc]e; w3c 20150513
x11; x11 licen[sc]e, x consortium licen[sc]e; x11 licensed
ofl; sil open font licen[sc]e, open font licen[sc]e, scripts sil org ofl; ofl 1 1
ms-pl; microsoft public licen[sc]e; ms pl
ms-rl; microsoft reciprocal licen[sc]e; ms rl
upl; universal permissive licen[sc]e; upl 1 0
ncsa; university of illinois ncsa open source licen[sc]e, ncsa open source licen[sc]e; uiuc ncsa
cddl; common development and distribution licen[sc]e, opensource org licenses? cddl; cddl
cpl; common public licen[sc]e; cpl 1 0
ipl; ibm public licen[sc]e; ipl 1 0
osl; open software licen[sc]e; osl 3 0
afl; academic free licen[sc]e; afl 3 0
ecl; educational community licen[sc]e; ecl 2 0
cecill; cecill free software licen[sc]e, cecill licen[sc]e, www cecill info; cecill
sspl; server side public licen[sc]e, www mongodb com licensing server side public license; sspl
busl; business source licen[sc]e, mariadb com bsl; busl 1 1
elastic; elastic licen[sc]e, www elastic co licensing elastic license; elastic 2 0
odbl; open database licen[sc]e, opendatacommons org licenses odbl; odbl
odc-by; open data commons attribution, opendatacommons org licenses by; odc by
pddl; public domain dedication and licen[sc]e, opendatacommons org licenses pddl; pddl
cc0; creative commons zero, creativecommons org publicdomain zero, cc0 1 0 universal; cc0, cc zero
public-domain; dedicated to the public domain, placed in the public domain, public domain dedication; public domain
ogl; open government licen[sc]e, www nationalarchives gov uk doc open government licence; ogl
fdl; gnu free documentation licen[sc]e, free documentation licen[sc]e, www gnu org licenses fdl; gfdl, gnu fdl
openrail; creativeml open rail m, open responsible ai licen[sc]e, bigscience rail licen[sc]e; openrail
all-rights-reserved; all rights reserved; proprietary and confidential
"""

# Families with versions: label, versions, full names and addresses, short names.
_FAMILIES = """
agpl; 1 3; gnu affero general public licen[sc]e, affero general public licen[sc]e, www gnu org licenses agpl; agpl, gnu agpl
lgpl; 2.1 2 3; gnu lesser general public licen[sc]e, gnu library general public licen[sc]e, lesser general public licen[sc]e, www gnu org licenses lgpl, www gnu org licenses old licenses lgpl; lgpl, gnu lgpl
gpl; 1 2 3; gnu general public licen[sc]e, general public licen[sc]e, www gnu org licenses gpl, www gnu org licenses old licenses gpl; gpl, gnu gpl
apache; 1.1 1 2; apache licen[sc]e, apache software licen[sc]e, www apache org licenses license; apache, asl
mpl; 1.1 1 2; mozilla public licen[sc]e, www mozilla org mpl; mpl
epl; 1 2; eclipse public licen[sc]e, www eclipse org legal epl; epl
eupl; 1.1 1.2; european union public licen[sc]e; eupl
"""

_SHARING = {
    "by-nc-sa": ("by nc sa", "attribution non ?commercial share ?alike"),
    "by-nc-nd": ("by nc nd", "attribution non ?commercial no ?deriv(ative)?s"),
    "by-nc": ("by nc", "attribution non ?commercial"),
    "by-sa": ("by sa", "attribution share ?alike"),
    "by-nd": ("by nd", "attribution no ?deriv(ative)?s"),
    "by": ("by", "attribution"),
}
_SHARING_VERSIONS = ["4.0", "3.0", "2.5", "2.0", "1.0"]

# What stands before a name where a text declares its license.
_NOTICE = (
    " ((licen[sc]ed|released|distributed|published|available|provided|covered|redistribute it and or modify it)"
    " (under|by)( an?| the)?( terms( and conditions)? of( an?| the)?)?|spdx licen[sc]e identifier) $"
)
_NAME, _SHORT = 2, 3
_SCORES = {1: 1.0, _NAME: 0.8, _SHORT: 0.5}
# Longest stretch of words that a rule looks at, and that a notice may take before it.
_AHEAD, _BEFORE = 26, 14


def rules() -> list[tuple[str, int, str]]:
    """All rules as (label, rank, pattern), those that win first.

    A pattern is matched against words with one space after each.
    """
    made = []
    for kind, (short, full) in _SHARING.items():
        for version in [*_SHARING_VERSIONS, ""]:
            number = version.replace(".", " ")
            label = f"cc-{kind}" + f"-{version}" * bool(version)
            for name in (f"creative commons {full}", f"creative commons {short}"):
                made.append((label, _NAME, f"{name} (international |unported |generic |licen[sc]e |version )*{number}".rstrip()))
            made.append((label, _NAME, f"creativecommons org licenses {short} {number}".rstrip()))
            made.append((label, _SHORT, f"cc {short} {number}".rstrip()))
    for family, versions, full, short in _lines(_FAMILIES):
        for rank, names in ((_NAME, full), (_SHORT, short)):
            for name in names.split(", "):
                for version in versions.split():
                    number = version.replace(".", " ") + "( 0)?" * ("." not in version)
                    made.append((f"{family}-{version}", rank, f"{name} {_VERSION}{number}"))
                    if rank == _SHORT:
                        made.append((f"{family}-{version}", rank, f"{name}v{number}"))
                # "apache" alone names much else.
                if name != "apache":
                    made.append((family, rank, name))
    for label, full, short in _lines(_SINGLE):
        made += [(label, _NAME, name) for name in full.split(", ")] + [(label, _SHORT, name) for name in short.split(", ")]
    made += [(label, _NAME, phrase) for phrase, label in PHRASES.items()]
    # With the spelling written out, a rule's second word is fixed and serves as a keyword.
    spelled = [
        (label, rank, pattern.replace("licen[sc]e", word)) for label, rank, pattern in made for word in ("license", "licence")
    ]
    return list(dict.fromkeys(spelled))


def _lines(block: str) -> list[list[str]]:
    return [line.split("; ") for line in block.strip().splitlines()]


def _by_word() -> dict[str, list[dict]]:
    """The rules by their first word."""
    found = defaultdict(list)
    for label, rank, pattern in rules():
        found[re.match(r"\w+", pattern)[0]].append({"label": label, "rank": rank, "pattern": f"^{pattern} "})
    return found


def keyword(pattern: str) -> str:
    """The longest word without which a pattern never matches."""
    # Optional words go; what is optional inside a word makes that word unfit.
    fixed = re.sub(r"\( [^)]*\)[?*]?|\([^)]* \)[?*]?", "", pattern)
    fixed = re.sub(r"\([^)]*\)", "?", fixed)
    return max((word for word in fixed.split() if word.isalnum()), key=len)


def _openings() -> list[str]:
    """The first words of all rules: two where the second one is fixed too."""
    return sorted({re.match(r"\w+( \w+(?![\w\[(?]))?", pattern)[0] for _, _, pattern in rules()})


def _n_words(spaced: Column) -> Column:
    """Words of a text in which one space goes with each."""
    return F.octet_length(spaced) - F.octet_length(F.replace(spaced, F.lit(" "), F.lit("")))


def _listed(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licenses named in each text; one row per row of ``docs``.

    Words are runs of letters, digits and other characters beyond ASCII.
    ``n_base`` counts the places of `PHRASES`, ``first_word`` and
    ``last_word`` are the smallest and largest of them in words from 0, and
    ``base_labels`` their labels.  ``labels`` adds those of all other rules,
    ``score`` is 1 where a notice declares a license, less for bare names and 0
    without any.  A null text counts as empty; repeated rows each give a row.
    """
    keywords = sorted({keyword(pattern) for _, _, pattern in rules()})
    text = F.lower(F.concat(F.lit(" "), F.coalesce(field(docs, text_column), F.lit(""))))
    spaced = F.rtrim(F.regexp_replace(text, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    words = (
        docs.select(field(docs, id_column).alias("id"), spaced.alias("spaced"))
        .select("id", _n_words(F.col("spaced")).cast("long").alias("n_words"), F.split(F.ltrim("spaced"), " ").alias("words"))
        .withColumn("words", F.when(F.arrays_overlap("words", F.lit(keywords)), F.col("words")).otherwise(F.array().cast("array<string>")))
    )

    kind = "map<string,array<struct<label:string,rank:int,pattern:string>>>"
    rule_table = F.from_json(F.lit(json.dumps(_by_word())), kind)
    phrase_table = F.from_json(F.lit(json.dumps(PHRASES)), "map<string,string>")
    opens = F.from_json(F.lit(json.dumps(dict.fromkeys(_openings(), True))), "map<string,boolean>")

    def starts_rule(word: Column, i: Column) -> Column:
        pair = F.concat(word, F.lit(" "), F.get("words", i + 1))
        return F.when(F.coalesce(F.element_at(opens, word), F.element_at(opens, pair)), i)

    places = F.filter(F.transform("words", starts_rule), lambda i: i.isNotNull())

    def look(at: Column) -> Column:
        """Place, words from there on and words before it, each with its spaces."""
        start = F.greatest(at - _BEFORE, F.lit(0))
        return F.struct(
            at.alias("at"),
            F.element_at("words", at + 1).alias("word"),
            F.concat(F.array_join(F.slice("words", at + 1, _AHEAD), " "), F.lit(" ")).alias("ahead"),
            F.concat(F.lit(" "), F.array_join(F.slice("words", start + 1, at - start), " "), F.lit(" ")).alias("before"),
        )

    def detect(place: Column) -> Column:
        """The first rule that matches at a place, and the words it covers."""
        hits = F.filter(F.element_at(rule_table, place["word"]), lambda r: F.rlike(place["ahead"], r["pattern"]))
        rule = F.get(hits, F.lit(0))
        length = _n_words(F.regexp_substr(place["ahead"], rule["pattern"]))
        return F.struct(
            place["at"].alias("at"),
            (place["at"] + length).alias("end"),
            F.when(place["before"].rlike(_NOTICE), 1).otherwise(rule["rank"]).alias("rank"),
            rule["label"].alias("label"),
            F.get(
                F.map_values(F.map_filter(phrase_table, lambda phrase, _: F.startswith(place["ahead"], F.concat(phrase, F.lit(" "))))),
                F.lit(0),
            ).alias("base"),
        )

    found = words.select("id", "n_words", F.transform(places, look).alias("places")).select(
        "id", "n_words", F.filter(F.transform("places", detect), lambda d: d["label"].isNotNull()).alias("found")
    )

    def keep(state: Column, d: Column) -> Column:
        """Take a detection's label unless it lies within one of at least its rank."""
        inside = d["end"] <= F.element_at(state["ends"], d["rank"])
        return F.when(inside, state).otherwise(
            F.struct(
                F.transform(
                    state["ends"], lambda end, i: F.when(i + 1 >= d["rank"], F.greatest(end, d["end"])).otherwise(end)
                ).alias("ends"),
                F.array_union(state["labels"], F.array(d["label"])).alias("labels"),
                F.least(state["rank"], d["rank"]).alias("rank"),
            )
        )

    # Detections come in the order of their places, so one pass that remembers
    # the furthest end seen per rank finds all that lie within another one.
    start = F.struct(
        F.array(*[F.lit(0)] * 3).alias("ends"), F.array().cast("array<string>").alias("labels"), F.lit(9).alias("rank")
    )
    base = F.filter("found", lambda d: d["base"].isNotNull())
    judged = found.select("id", "n_words", base.alias("base"), F.aggregate("found", start, keep).alias("kept"))
    scores = F.from_json(F.lit(json.dumps({str(k): v for k, v in _SCORES.items()})), "map<string,double>")
    return judged.select(
        F.col("id").alias(id_column),
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.get("base.at", F.lit(0)).cast("long").alias("first_word"),
        F.get("base.at", F.size("base") - 1).cast("long").alias("last_word"),
        _listed(F.col("base.base")).alias("base_labels"),
        _listed(F.concat("base.base", "kept.labels")).alias("labels"),
        F.coalesce(F.element_at(scores, F.col("kept.rank").cast("string")), F.lit(0.0)).alias("score"),
    )
