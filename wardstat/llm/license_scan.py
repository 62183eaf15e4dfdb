"""Licences named or granted in texts, recognised by their sentences.

Every sentence of a text is normalised and searched for known licence sentences,
the more specific ones first, which gives each text a sequence of sentence
identifiers; one sentence may name several licences.  Ordered
rules then turn stretches of that sequence into licences; a rule takes the
identifiers it matched, so the full text of a licence is not reported again as
the shorter licence it contains.

Everything runs as built-in Spark expressions inside one scan, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from wardstat.llm.shared import bind

#: Words of which every known sentence has at least one; other texts are not split.
#: They are looked for before normalisation, so any signs or line breaks may part them.
KEYWORDS = ("licen[cs]|copyright|permission|redistribut|warrant|rights reserved|public domain|creative commons|attribution|cc0|cc by|spdx|liab|endorse"
            "|released under|distributed under|advertising").replace(" ", r"[^\p{L}\p{N}]+")

#: Known sentences: identifier and the pattern that finds it in a normalised
#: sentence (lower case, words and digits separated by single spaces).
SENTENCES = [
    ("mit-grant", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit-notice", r"the above copyright notice and this permission notice shall be included in all copies"),
    ("mit-warranty", r"the software is provided as is without warranty of any kind"),
    ("mit-liability", r"in no event shall the authors or copyright holders be liable for any claim"),
    ("isc-grant", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("isc-warranty", r"the software is provided as is and the author disclaims all warranties"),
    ("bsd-grant", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-source", r"redistributions of source code must retain the above copyright notice"),
    ("bsd-binary", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-advertising", r"all advertising materials mentioning features or use of this software must display"),
    ("bsd-endorse", r"neither the name of .* may be used to endorse or promote products"),
    ("bsd-warranty", r"this software is provided by .* as is and any express or implied warranties"),
    ("agpl-3-ref", r"gnu affero general public license( as published by the free software foundation)?( either)?,? version 3"),
    ("lgpl-2.1-ref", r"gnu (lesser|library) general public license( as published by the free software foundation)?( either)?,? version 2 1"),
    ("lgpl-3-ref", r"gnu lesser general public license( as published by the free software foundation)?( either)?,? version 3"),
    ("gpl-2-later", r"gnu general public license( as published by the free software foundation)?( either)?,? version 2( of the license)? or (at your option )?any later version"),
    ("gpl-3-later", r"gnu general public license( as published by the free software foundation)?( either)?,? version 3( of the license)? or (at your option )?any later version"),
    ("gpl-2-ref", r"gnu general public license( as published by the free software foundation)?,? version 2\b"),
    ("gpl-3-ref", r"gnu general public license( as published by the free software foundation)?,? version 3\b"),
    ("gpl-ref", r"gnu general public license"),
    ("apache-2-ref", r"\bapache license,? version 2( 0)?"),
    ("apache-ref", r"\bapache license"),
    ("mpl-2-ref", r"mozilla public license,? (version|v) ?2"),
    ("mit-ref", r"\bmit license"),
    ("bsd-3-ref", r"\b(bsd 3 clause|3 clause bsd|new bsd) license"),
    ("bsd-2-ref", r"\b(bsd 2 clause|2 clause bsd|simplified bsd) license"),
    ("bsd-ref", r"\bbsd license"),
    ("cc-by-nc-nd", r"\bcc by nc nd|attribution non ?commercial no ?deriv"),
    ("cc-by-nc-sa", r"\bcc by nc sa|attribution non ?commercial share ?alike"),
    ("cc-by-nc", r"\bcc by nc\b|attribution non ?commercial"),
    ("cc-by-nd", r"\bcc by nd\b|attribution no ?deriv"),
    ("cc-by-sa", r"\bcc by sa\b|attribution share ?alike"),
    ("cc-by", r"\bcc by\b|creative commons attribution"),
    ("cc0", r"\bcc0\b|creative commons zero"),
    ("unlicense", r"this is free and unencumbered software released into the public domain"),
    ("public-domain", r"(released|placed|dedicated) (in|into|to) the public domain"),
    ("all-rights", r"all rights reserved"),
]
#: Found only in sentences without any of the above.
OTHER = "other-licence", r"\b(licensed|released|distributed) under\b|\bunder the terms of .* licen[cs]e"
#: What a sentence says is not granted, up to a "but".
DENIED = r"\b(not|never|no longer)( \w+){0,2} (licensed|released|distributed|available|provided) under\b.*?( but\b|$)"
#: An SPDX tag with its expression of identifiers, exceptions, and one identifier.
SPDX = r"(?i)spdx-license-identifier:\s*(\(*[\w.+-]+\)*(?:\s+(?:AND|OR|WITH)\s+\(*[\w.+-]+\)*)*)"
SPDX_OTHER = r"(?i)\s+WITH\s+\(*[\w.+-]+|\s+(AND|OR)\s+"
SPDX_ID = r"\w[\w+-]*(?:\.[\w+-]+)*"

#: Rules in order: licence and the identifiers that must follow one another.
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "mit-warranty", "mit-liability"]),
    ("MIT", ["mit-grant", "mit-notice", "mit-warranty"]),
    ("MIT", ["mit-grant"]),
    ("ISC", ["isc-grant", "isc-warranty"]),
    ("ISC", ["isc-grant"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorse", "bsd-warranty"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorse"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse", "bsd-warranty"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-warranty"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-2-ref"]),
    ("AGPL-3.0", ["agpl-3-ref"]),
    ("LGPL-2.1", ["lgpl-2.1-ref"]),
    ("LGPL-3.0", ["lgpl-3-ref"]),
    ("GPL-2.0-or-later", ["gpl-2-later"]),
    ("GPL-3.0-or-later", ["gpl-3-later"]),
    ("GPL-2.0", ["gpl-2-ref"]),
    ("GPL-3.0", ["gpl-3-ref"]),
    ("GPL", ["gpl-ref"]),
    ("MPL-2.0", ["mpl-2-ref"]),
    ("MIT", ["mit-ref"]),
    ("BSD-3-Clause", ["bsd-3-ref"]),
    ("BSD-2-Clause", ["bsd-2-ref"]),
    ("BSD", ["bsd-ref"]),
    ("Apache", ["apache-ref"]),
    ("CC-BY-NC-ND", ["cc-by-nc-nd"]),
    ("CC-BY-NC-SA", ["cc-by-nc-sa"]),
    ("CC-BY-NC", ["cc-by-nc"]),
    ("CC-BY-ND", ["cc-by-nd"]),
    ("CC-BY-SA", ["cc-by-sa"]),
    ("CC-BY", ["cc-by"]),
    ("CC0-1.0", ["cc0"]),
    ("Unlicense", ["unlicense"]),
    ("Public-Domain", ["public-domain"]),
    ("All-Rights-Reserved", ["all-rights"]),
    ("Unrecognised", ["other-licence"]),
]


def licence_sentences(text: Column) -> Column:
    """The text's licence sentences in order: array of (sentence number from 0, identifier, sentence).

    A sentence that names several licences is there once for each.

    Sentences end at a full stop, exclamation or question mark, colon or semicolon
    before white space, and at blank lines; a single line break is a space, since
    licence texts are wrapped.  A semicolon before the version of a licence and the
    colon of an SPDX identifier end none.  Comment signs at the start of lines are dropped.
    """
    plain = F.regexp_replace(text, r"(?m)^[ \t]*(?:/?\*+/?|//+|#+|--+|;+)[ \t]?", "")
    sentences = F.split(plain, r"(?i)(?<=[.!?:;])(?<!spdx-license-identifier:)(?!(?<=;)\s+(?:either\s+)?version\b)\s+|\n\s*\n")

    def found(normal: Column) -> Column:
        # What a pattern matches gives way to its identifier, so that no later one matches it again.
        for name, pattern in SENTENCES:
            normal = F.regexp_replace(normal, pattern, f"<{name}>")
        return bind(normal, lambda s: F.when(F.contains(s, F.lit("<")), F.regexp_extract_all(s, F.lit("<([^>]+)>")))
                    .when(s.rlike(OTHER[1]), F.array(F.lit(OTHER[0]))))

    def identify(sentence: Column) -> Column:
        normal = F.trim(F.regexp_replace(F.lower(F.regexp_replace(sentence, SPDX, " ")), r"[^\p{L}\p{N}+]+", " "))
        tags = F.regexp_extract_all(F.regexp_replace(F.regexp_extract(sentence, SPDX, 1), SPDX_OTHER, " "), F.lit(SPDX_ID), F.lit(0))
        none = F.array().cast("array<string>")
        return F.concat(F.transform(tags, lambda t: F.concat(F.lit("spdx:"), t)), F.coalesce(found(F.regexp_replace(normal, DENIED, " ")), none))

    numbered = F.transform(sentences, lambda s, i: F.when(s.rlike(f"(?i){KEYWORDS}"), F.transform(
        identify(s), lambda name: F.struct(i.alias("number"), name.alias("id"), s.alias("sentence")))))
    none = F.array().cast("array<struct<number:int,id:string,sentence:string>>")
    return F.when(text.rlike(f"(?i){KEYWORDS}"), F.flatten(F.filter(numbered, lambda s: s.isNotNull()))).otherwise(none)


def licences(identifiers: Column) -> Column:
    """The distinct licences in a sequence of sentence identifiers: those of SPDX tags, then what the ordered rules find."""
    tags = F.transform(F.filter(identifiers, lambda i: i.startswith("spdx:")), lambda i: F.regexp_replace(
        F.regexp_replace(F.substr(i, F.lit(6)), r"\+$", "-or-later"), "-only$", ""))
    rules = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit("".join(f"<{i}>" for i in ids)).alias("ids")) for name, ids in RULES])
    start = F.struct(F.concat(F.lit(""), F.array_join(F.transform(identifiers, lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "")).alias("left"),
                     tags.alias("found"))
    apply = lambda state, rule: F.when(F.contains(state["left"], rule["ids"]), F.struct(
        F.replace(state["left"], rule["ids"], F.lit("|")).alias("left"),
        F.array_append(state["found"], rule["licence"]).alias("found"))).otherwise(state)
    return F.when(F.size(identifiers) > 0, F.aggregate(rules, start, apply, lambda s: F.array_distinct(s["found"]))) \
        .otherwise(F.array().cast("array<string>"))


def scan_licences(docs: DataFrame) -> DataFrame:
    """``docs`` with ``licences`` (names, in rule order) and ``licence_sentences`` (the evidence).

    Needs ``text``; columns of these two names are replaced.  Null and empty texts
    and texts without licence sentences get two empty arrays.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("licence_sentences", licence_sentences(text)) \
        .withColumn("licences", licences(F.transform("licence_sentences", lambda s: s["id"])))
