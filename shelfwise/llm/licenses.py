"""License detection with an ordered list of signature rules, in DataFrame functions only.

A text is first reduced to its words. Plain keywords decide which rules are tried at all. Rules have a
priority: 3 for tags and addresses that name a license, 2 for its name in a sentence or a known
passage of its text, 1 for hints. Of overlapping detections, one that lies within another of the same or a higher
priority is dropped.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Base phrases and their labels; these detections are never dropped.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: License label: its identifier in words, and how sentences name it (a regular expression over words).
NAMES = {
    "0bsd": ("0bsd", "zero clause bsd"),
    "afl-3.0": ("afl 3 0", "academic free license"),
    "agpl-3.0": ("agpl 3 0", "(?:gnu )?affero general public license|agpl ?v?3"),
    "apache-1.1": ("apache 1 1", "apache software license(?: version)? 1 1"),
    "apache-2.0": ("apache 2 0", "apache(?: software)? licen[cs]e(?: version)? v?2(?: 0)?|apache v?2(?: 0)?"),
    "artistic-2.0": ("artistic 2 0", "artistic license(?: version)? 2(?: 0)?"),
    "bsd-2-clause": ("bsd 2 clause", "(?:simplified|freebsd|2 clause|two clause) bsd|bsd 2 clause"),
    "bsd-3-clause": ("bsd 3 clause", "(?:new|modified|revised|3 clause|three clause) bsd|bsd 3 clause"),
    "bsd-4-clause": ("bsd 4 clause", "(?:original|4 clause|four clause) bsd"),
    "bsl-1.0": ("bsl 1 0", "boost software license"),
    "busl-1.1": ("busl 1 1", "business source license"),
    "cc-by-4.0": ("cc by 4 0", "creative commons attribution 4 0|cc by 4 0"),
    "cc-by-nc-4.0": ("cc by nc 4 0", "creative commons attribution non ?commercial(?: 4 0)?|cc by nc"),
    "cc-by-nc-nd-4.0": ("cc by nc nd 4 0", "creative commons attribution non ?commercial no ?deriv(?:ative)?s|cc by nc nd"),
    "cc-by-nc-sa-4.0": ("cc by nc sa 4 0", "creative commons attribution non ?commercial share ?alike|cc by nc sa"),
    "cc-by-nd-4.0": ("cc by nd 4 0", "creative commons attribution no ?deriv(?:ative)?s|cc by nd"),
    "cc-by-sa-4.0": ("cc by sa 4 0", "creative commons attribution share ?alike|cc by sa"),
    "cc0-1.0": ("cc0 1 0", "cc0|creative commons zero"),
    "cddl-1.0": ("cddl 1 0", "common development and distribution license"),
    "cecill-2.1": ("cecill 2 1", "cecill(?: license)?"),
    "cpl-1.0": ("cpl 1 0", "common public license"),
    "ecl-2.0": ("ecl 2 0", "educational community license"),
    "elastic-2.0": ("elastic 2 0", "elastic license(?: 2 0)?"),
    "epl-1.0": ("epl 1 0", "eclipse public license(?: version| v)? ?1(?: 0)?"),
    "epl-2.0": ("epl 2 0", "eclipse public license(?: version| v)? ?2(?: 0)?"),
    "eupl-1.2": ("eupl 1 2", "european union public licen[cs]e"),
    "gfdl-1.3": ("gfdl 1 3", "gnu free documentation license|gfdl"),
    "gpl-1.0": ("gpl 1 0", "(?:gnu )?gpl(?: version| v)? ?1"),
    "gpl-2.0": ("gpl 2 0", "(?:gnu )?gpl(?: version| v)? ?2|gnu general public license(?: as published by the free software foundation)? version 2"),
    "gpl-3.0": ("gpl 3 0", "(?:gnu )?gpl(?: version| v)? ?3|gnu general public license(?: as published by the free software foundation)? version 3"),
    "isc": ("isc", "isc licen[cs]e"),
    "lgpl-2.1": ("lgpl 2 1", "(?:gnu )?lgpl(?: version| v)? ?2(?: 1)?|gnu lesser general public license(?: version)? 2 1"),
    "lgpl-3.0": ("lgpl 3 0", "(?:gnu )?lgpl(?: version| v)? ?3|gnu lesser general public license(?: version)? 3"),
    "lppl-1.3c": ("lppl 1 3c", "latex project public license"),
    "mit": ("mit", "mit licen[cs]e|expat licen[cs]e"),
    "mit-0": ("mit 0", "mit no attribution"),
    "mpl-1.1": ("mpl 1 1", "mozilla public license(?: version| v)? ?1 1"),
    "mpl-2.0": ("mpl 2 0", "mozilla public license(?: version| v)? ?2(?: 0)?"),
    "ms-pl": ("ms pl", "microsoft public license"),
    "ncsa": ("ncsa", "university of illinois ncsa open source license"),
    "odbl-1.0": ("odbl 1 0", "open database license|odbl"),
    "ofl-1.1": ("ofl 1 1", "sil open font license|open font license"),
    "osl-3.0": ("osl 3 0", "open software license"),
    "pddl-1.0": ("pddl 1 0", "public domain dedication and license"),
    "postgresql": ("postgresql", "postgresql licen[cs]e"),
    "python-2.0": ("python 2 0", "python software foundation license|psf license"),
    "sspl-1.0": ("sspl 1 0", "server side public license"),
    "unlicense": ("unlicense", "the unlicense"),
    "upl-1.0": ("upl 1 0", "universal permissive license"),
    "w3c": ("w3c", "w3c software notice"),
    "wtfpl": ("wtfpl", "do what the f\\w+ you want to public license"),
    "zlib": ("zlib", "zlib licen[cs]e|zlib libpng license"),
    "zpl-2.1": ("zpl 2 1", "zope public license"),
}

#: Keyword (if any), expression and priority of the ways to state a license; {id} and {name} are those of NAMES.
STATEMENTS = (
    ("spdx", "spdx licen[cs]e identifier {id}", 3),
    ("licenses", "(?:opensource org|spdx org|choosealicense com|gnu org|apache org) licenses {id}(?: html| txt)?", 3),
    ("license", "license {id}", 3),
    ("under", "(?:licen[cs]ed|released|distributed|available|published|provided|offered) under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?(?:{name})", 2),
    ("", "{name}", 2),
)

#: Passages and hints: label, keyword (in every text that the expression matches), expression, priority.
PASSAGES = (
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy of this software", 2),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", 2),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted", 2),
    ("bsd-3-clause", "endorse", "may be used to endorse or promote products derived from this software without specific prior written permission", 2),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display", 2),
    ("zlib", "altered", "altered source versions must be plainly marked as such", 2),
    ("bsl-1.0", "machine", "machine executable object code generated by a source language processor", 2),
    ("gpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu general public license", 2),
    ("lgpl", "lesser", "gnu lesser general public license", 2),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain", 2),
    ("cc0-1.0", "waive", "waive all copyright and related or neighboring rights", 2),
    ("cc-by-4.0", "creativecommons", "creativecommons org licenses by 4 0", 3),
    ("cc-by-3.0", "creativecommons", "creativecommons org licenses by 3 0", 3),
    ("cc-by-sa-4.0", "creativecommons", "creativecommons org licenses by sa 4 0", 3),
    ("cc-by-nc-4.0", "creativecommons", "creativecommons org licenses by nc 4 0", 3),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0", 3),
    ("apache", "apache", "apache licen[cs]e", 1),
    ("mozilla", "mozilla", "mozilla public license", 1),
    ("eclipse", "eclipse", "eclipse public license", 1),
    ("bsd", "bsd", "bsd (?:style )?licen[cs]e", 1),
    ("gpl", "gpl", "(?:gnu )?gpl", 1),
    ("creative-commons", "creative", "creative commons(?: licen[cs]e)?", 1),
    ("public-domain", "public", "(?:in|into|to) the public domain", 2),
    ("public-domain", "public", "public domain", 1),
    ("copyright", "copyright", "copyright (?:c )?(?:19|20)[0-9]{2}(?: (?:19|20)?[0-9]{2})?", 1),
    ("reserved", "reserved", "(?:some|no) rights reserved", 1),
    ("proprietary", "proprietary", "proprietary and confidential|proprietary licen[cs]e", 2),
    ("proprietary", "prohibited", "unauthori[sz]ed (?:copying|use|reproduction|distribution)(?: [a-z]+){0,12} (?:is )?(?:strictly )?prohibited", 2),
    ("proprietary", "written", "without (?:the )?(?:prior )?(?:express )?written (?:consent|permission)", 1),
    ("non-commercial", "commercial", "(?:for )?non ?commercial (?:use|purposes)(?: only)?", 1),
    ("no-warranty", "warranty", "without warranty of any kind", 1),
)

#: A text in which no word or phrase starts like these has no detections.
STEMS = ("licen", "copyright", "spdx", "rights reserved", "public domain", "creative commons", "creativecommons", "cc by", "cc0", "gpl", "gnu ",
         "agpl", "lgpl", "bsd", "odbl", "gfdl", "cecill", "apache", "mozilla", "eclipse public", "permission", "redistribut", "warranty",
         "proprietary", "non commercial", "noncommercial", "prohibited", "written consent", "altered source", "endorse or", "advertising materials",
         "machine executable", "unencumbered", "unlicense", "waive all", "mit no attribution", "w3c software notice")
_SPANS = "array<struct<start:int,end:int,priority:int,label:string>>"


def rules() -> list[dict]:
    """All signature rules: the statements of every named license, then passages and hints."""
    out = []
    for label, (words, name) in NAMES.items():
        for key, pattern, priority in STATEMENTS:
            out.append({"label": label, "key": key, "pattern": pattern.format(id=words, name=name), "priority": priority})
    out += [{"label": label, "key": key, "pattern": p, "priority": n} for label, key, p, n in PASSAGES]
    return [r | {"pattern": f"(?<= )(?:{r['pattern']})(?= )"} for r in out]


def _let(value: Column, body) -> Column:
    return F.transform(F.array(value), body)[0]


def _blanks(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def _spans(text: Column, rule: Column) -> Column:
    """Places (in words) where a rule matches a text whose words stand between single blanks."""
    def place(gaps: Column, hits: Column) -> Column:
        start = F.struct(F.lit(-1).alias("at"), F.array().cast(_SPANS).alias("found"))

        def step(now: Column, i: Column) -> Column:
            first = now["at"] + _blanks(F.get(gaps, i))
            last = first + _blanks(F.get(hits, i))
            return F.struct(last.cast("int").alias("at"), F.concat(now["found"], F.array(F.struct(
                first.cast("int").alias("start"), (last + 1).cast("int").alias("end"), rule["priority"].alias("priority"), rule["label"].alias("label")))).cast(_SPANS).alias("found"))
        return F.aggregate(F.sequence(F.lit(0), F.size(hits) - 1), start, step, lambda now: now["found"])
    return _let(F.regexp_extract_all(text, rule["pattern"], F.lit(0)), lambda hits: F.when(
        F.size(hits) > 0, _let(F.split(text, rule["pattern"], -1), lambda gaps: place(gaps, hits))).otherwise(F.array().cast(_SPANS)))


def _resolved(spans: Column) -> Column:
    """Drop spans that lie within one of at least their priority. One pass in order of start, longest first."""
    order = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), (-s["priority"]).alias("rank"), s["label"].alias("label")))
    ends = [f"end{p}" for p in (1, 2, 3)]  # how far spans of each priority or more reach

    def step(now: Column, s: Column) -> Column:
        end, priority = -s["back"], -s["rank"]
        inside = F.when(priority == 1, now["end1"]).when(priority == 2, now["end2"]).otherwise(now["end3"]) >= end
        kept = F.concat(now["kept"], F.array(F.struct(s["start"], end.alias("end"), priority.alias("priority"), s["label"])).cast(_SPANS))
        return F.struct(F.when(inside, now["kept"]).otherwise(kept).alias("kept"),
                        *(F.when(priority >= p, F.greatest(now[e], end)).otherwise(now[e]).alias(e) for p, e in zip((1, 2, 3), ends, strict=True)))
    start = F.struct(F.array().cast(_SPANS).alias("kept"), *(F.lit(0).alias(e) for e in ends))
    return F.aggregate(F.array_sort(order), start, step, lambda now: now["kept"])


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add what the rules and base phrases find in every whole text.

    ``n_words``; ``base``: by base phrase its label, number of places, first and last start (words from 0);
    ``licenses``: detections (start, end, priority, label) left after suppression. NULL counts as an empty
    text, which has no words and no detections. Input columns of these names are replaced.
    """
    # lower() also turns two signs outside A-Z into ASCII letters, k and i with a dot; no phrase can come from them
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(f"`{text}`"), F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")), F.lit(" "))
    apart = F.replace(F.col("__words"), F.lit(" "), F.lit("  "))  # so that neighbouring phrases share no blank

    def phrase(name: str, label: str) -> Column:
        sought, size = " " + name.replace(" ", "  ") + " ", name.count(" ") + 1
        def places(line: Column) -> Column:
            before = F.substring_index(line, sought, 1)
            after = F.substring_index(line, sought, -1)
            n = (F.octet_length(line) - F.octet_length(F.replace(line, F.lit(sought), F.lit("")))) / len(sought)
            return F.struct(F.lit(label).alias("label"), n.cast("long").alias("n"), F.floor(_blanks(before) / 2).alias("first"),
                            (F.col("n_words") - F.floor(_blanks(after) / 2) - size).alias("last"))
        return F.when(F.contains(F.col("__words"), F.lit(f" {name} ")), _let(apart, places))

    listed = F.from_json(F.lit(json.dumps(rules())), "array<struct<label:string,key:string,pattern:string,priority:int>>")
    tried = F.filter(listed, lambda r: F.contains(F.col("__words"), r["key"]))
    found = F.flatten(F.transform(tried, lambda r: _spans(F.col("__words"), r)))
    any_stem = F.lit(False)
    for stem in STEMS:
        any_stem = any_stem | F.contains(F.col("__words"), F.lit(f" {stem}"))
    return (docs.drop("n_words", "base", "licenses").withColumn("__words", words)
            .withColumn("n_words", F.when(F.col("__words") == "  ", 0).otherwise(_blanks(F.col("__words")) - 1).cast("long"))
            .withColumn("base", F.array_compact(F.array(*(phrase(p, label) for p, label in BASE_PHRASES.items()))))
            .withColumn("licenses", F.when(any_stem, _resolved(found)).otherwise(F.array().cast(_SPANS))).drop("__words"))
