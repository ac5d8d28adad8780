"""Find paragraphs that put a document under a known licence.

A sparse logistic regression over hashed words and word pairs names the licence family of
each paragraph, or "unknown". It learns from the sentences below, with words left out at
random or wrapped to a few words a line, against all paragraphs of the corpus that don't
speak of licences. Only words and pairs of the sentences count, so equal sets of them are
learnt once, with their number as weight. The cut between licences and unknown text is
calibrated on all paragraphs that it hasn't learnt from, and a found paragraph must also
contain most words and word pairs of one of the sentences, together with the lines around
it, since notices are often wrapped. The sentence that fits best gives the family.
"""

from __future__ import annotations

import functools
import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from logfold.llm.storage import read_table, stored

UNKNOWN = "unknown"
#: Sentences by which texts grant a licence. They are often wrapped over several lines.
NOTICES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "you may not use this file except in compliance with the License"],
    "mit": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of "
            "the GNU General Public License as published by the Free Software Foundation"],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 3.",
             "This library is free software; you can redistribute it and/or modify it under the terms of "
             "the GNU Lesser General Public License as published by the Free Software Foundation"],
    "agpl": ["Licensed under the GNU Affero General Public License, version 3.",
             "This program is free software: you can redistribute it and/or modify it under the terms of "
             "the GNU Affero General Public License as published by the Free Software Foundation"],
    "bsd": ["Licensed under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "isc": ["Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc-by": ["Licensed under CC BY 4.0.",
              "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nd": ["Licensed under CC BY-ND 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-nc-sa": ["Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons "
                    "Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "cc-by-nc-nd": ["Licensed under CC BY-NC-ND 4.0.", "This work is licensed under a Creative Commons "
                    "Attribution-NonCommercial-NoDerivatives 4.0 International License."],
}
#: Names that grant a licence only where they stand more or less alone, as in a heading.
HEADINGS = {
    "apache-2.0": ["Apache License, Version 2.0"], "mit": ["The MIT License (MIT)", "MIT License"],
    "gpl": ["GNU General Public License", "GNU GPL version 2"],
    "lgpl": ["GNU Lesser General Public License", "GNU LGPL version 3"],
    "agpl": ["GNU Affero General Public License", "GNU AGPL version 3"],
    "bsd": ["BSD 3-Clause License", "BSD 2-Clause License"], "isc": ["ISC License"],
    "mpl-2.0": ["Mozilla Public License Version 2.0"],
    "cc-by": ["Creative Commons Attribution 4.0", "CC Attribution 4.0"],
    "cc-by-sa": ["Creative Commons Attribution-ShareAlike 4.0", "CC Attribution-ShareAlike 4.0"],
    "cc-by-nd": ["Creative Commons Attribution-NoDerivatives 4.0", "CC Attribution-NoDerivatives 4.0"],
    "cc-by-nc": ["Creative Commons Attribution-NonCommercial 4.0", "CC Attribution-NonCommercial 4.0"],
    "cc-by-nc-sa": ["Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
                    "CC Attribution-NonCommercial-ShareAlike 4.0"],
    "cc-by-nc-nd": ["Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
                    "CC Attribution-NonCommercial-NoDerivatives 4.0"],
}
#: Identifiers after "SPDX-License-Identifier:".
TAGS = {
    "apache-2.0": ["Apache-2.0"], "mit": ["MIT"], "bsd": ["BSD-3-Clause", "BSD-2-Clause"], "isc": ["ISC"],
    "gpl": ["GPL-3.0-or-later", "GPL-3.0-only", "GPL-2.0-or-later", "GPL-2.0-only", "GPL-2.0"],
    "lgpl": ["LGPL-3.0-or-later", "LGPL-3.0-only", "LGPL-2.1-or-later", "LGPL-2.1-only", "LGPL-2.1"],
    "agpl": ["AGPL-3.0-or-later", "AGPL-3.0-only", "AGPL-3.0"], "mpl-2.0": ["MPL-2.0"],
    "cc-by": ["CC-BY-4.0"], "cc-by-sa": ["CC-BY-SA-4.0"], "cc-by-nd": ["CC-BY-ND-4.0"], "cc-by-nc": ["CC-BY-NC-4.0"],
    "cc-by-nc-sa": ["CC-BY-NC-SA-4.0"], "cc-by-nc-nd": ["CC-BY-NC-ND-4.0"],
}
#: Words and word pairs that tell licences apart. A template needs all of its own, and a
#: paragraph that holds one of another family isn't the template's licence.
SHARE, SELL, CHANGE = ["sa", "sharealike", "share alike"], ["nc", "noncommercial", "non commercial"], [
    "nd", "noderivatives", "noderivs", "no derivatives"]
NAMES = {
    "apache-2.0": ["apache"], "mit": ["mit"], "gpl": ["gpl"], "lgpl": ["lgpl", "lesser", "gnu library"],
    "agpl": ["agpl", "affero"], "bsd": ["bsd"], "isc": ["isc"], "mpl-2.0": ["mpl", "mozilla"], "cc-by": [],
    "cc-by-sa": SHARE, "cc-by-nd": CHANGE, "cc-by-nc": SELL, "cc-by-nc-sa": SELL + SHARE, "cc-by-nc-nd": SELL + CHANGE,
    UNKNOWN: ["zlib", "boost", "eclipse", "epl", "artistic", "cddl", "eupl", "wtfpl", "unlicense", "cc0"],
}
VERSION = "2 0"
#: A notice counts only with one of the words that grant something.
GRANTING = ["licensed", "released", "under", "permission", "permitted", "redistribute", "compliance", "subject"]
#: Word pairs that deny a licence, such as "not released" or "isn't licensed".
DENIALS = [f"{no} {verb}" for no in ("not", "never", "longer", "t")
           for verb in ("released", "licensed", "distributed", "published", "available", "covered", "subject", "under")]
#: Sentences that speak of licences without granting one.
OTHER = ["The driver had lost his license two years before.", "A licence is needed to sell food in the market.",
         "The city issued a new version of the parking permit.", "All rights reserved.",
         "This work is the best of the year.", "The work was released in version 3 of the album.",
         "Mit dem Zug.", "Er kam mit ihr und mit uns.", "mit"]
VARIANTS = 40
#: All paragraphs of unknown text together weigh at most as much as so many examples, so that
#: a large corpus doesn't drown the licences.
UNKNOWN_WEIGHT = 2_000
FALSE_ALARMS = 0.001
LEAST_SIMILARITY = 0.6
#: Shorter templates must be there whole, not as single words.
LEAST_GRAMS = 4
#: So many lines before and after a paragraph may hold the rest of a wrapped notice.
NEIGHBOURS = 3


def grams(text: Column) -> Column:
    """Distinct lower-case words and pairs of neighbouring words."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0)))))


WORD = re.compile(r"[^\W_]+")
LICENCE_TALK = ["licence", "license", "copyright", "redistribut", "permission"]


def paragraphs_in_place(docs: DataFrame) -> DataFrame:
    """The same, with `around`: the line joined to its neighbours."""
    def in_place(line: Column, i: Column) -> Column:
        first = F.greatest(i - NEIGHBOURS, F.lit(0))
        around = F.slice("lines", first + 1, i - first + 1 + NEIGHBOURS)
        return F.struct(line.alias("text"), F.concat_ws(" ", around).alias("around"))

    return (docs.select("doc_id", F.split("text", "\n").alias("lines"))
            .select("doc_id", F.posexplode(F.transform("lines", in_place)).alias("paragraph", "line"))
            .select("doc_id", "paragraph", "line.*").where(F.trim("text") != ""))


def templates(spark: SparkSession) -> DataFrame:
    """licence, kind (notice, heading or tag) and text of all templates."""
    tags = {family: [f"SPDX-License-Identifier: {tag}" for tag in tags] for family, tags in TAGS.items()}
    rows = [(family, kind, text) for kind, known in (("notice", NOTICES), ("heading", HEADINGS), ("tag", tags))
            for family, texts in known.items() for text in texts]
    return spark.createDataFrame(rows, "licence string, kind string, text string")


def known_marks() -> list[str]:
    """All words and word pairs of the templates and of the other sentences."""
    texts = [text for known in (NOTICES, HEADINGS, TAGS) for texts in known.values() for text in texts]
    found = set()
    for text in [*texts, *OTHER, "SPDX-License-Identifier:"]:
        words = WORD.findall(text.lower())
        found |= {*words, *map(" ".join, zip(words, words[1:]))}
    return sorted(found)


KNOWN_MARKS = known_marks()


def marks(text: Column) -> Column:
    """The distinct known words and word pairs of a text, in order."""
    def known(words: Column) -> Column:
        # The last word has no neighbour and stands alone once more.
        pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)),
                           lambda a, b: F.when(a.isin(KNOWN_MARKS), F.concat_ws(" ", a, b)))
        return F.filter(F.concat(words, pairs), lambda mark: mark.isin(KNOWN_MARKS))

    # As an argument of `known`, the text is cut once and not for each use of its words.
    found = F.flatten(F.transform(F.array(F.split(F.lower(text), r"[^\p{L}\p{N}]+")), known))
    return F.coalesce(F.sort_array(F.array_distinct(found)), F.array().cast("array<string>"))


def plain_paragraphs(docs: DataFrame) -> DataFrame:
    """The sets of known marks of all paragraphs that have no talk of licences around them, and
    the number `n` of paragraphs with each."""
    def with_talk(line: Column) -> Column:
        lower = F.lower(line)
        return F.struct(line.alias("text"), functools.reduce(
            Column.__or__, [F.contains(lower, F.lit(word)) for word in LICENCE_TALK]).alias("talk"))

    def plain(line: Column, i: Column) -> Column:
        first = F.greatest(i - NEIGHBOURS, F.lit(0))
        around = F.slice("lines", first + 1, i - first + 1 + NEIGHBOURS)
        return F.when(~F.exists(around, lambda near: near["talk"]), line["text"])

    return (docs.select(F.transform(F.split("text", "\n"), with_talk).alias("lines"))
            .select(F.explode(F.transform("lines", plain)).alias("text")).where(F.trim("text") != "")
            .groupBy(marks(F.col("text")).alias("marks")).agg(F.count(F.lit(1)).alias("n")))


def examples(docs: DataFrame) -> DataFrame:
    """licence, marks, how many paragraphs `n` have them, and whether the row is held out for
    calibration."""
    spark = docs.sparkSession
    known = templates(spark).drop("kind").unionByName(
        spark.createDataFrame([(UNKNOWN, t) for t in OTHER], "licence string, text string"))
    words = F.split("text", " ")
    thinned = F.filter(words, lambda w, i: F.pmod(F.xxhash64(w, i, F.col("variant")), F.lit(8)) > 0)
    n = F.size(words)
    length = F.least(n, 4 + F.pmod("variant", F.lit(5)))
    wrapped = F.slice(words, 1 + F.pmod(F.xxhash64("variant"), n - length + 1).cast("int"), length)
    known = (known.withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1))))
             .withColumn("text", F.when(F.col("variant") == 0, F.col("text")).when(
                 F.col("variant") % 2 == 0, F.concat_ws(" ", wrapped)).otherwise(F.concat_ws(" ", thinned)))
             .select("licence", marks(F.col("text")).alias("marks"), F.lit(1).cast("long").alias("n"),
                     F.lit(False).alias("held_out"), F.lit(False).alias("plain")))
    return known.unionByName(plain_paragraphs(docs).select(
        F.lit(UNKNOWN).alias("licence"), "marks", "n", (F.pmod(F.xxhash64("marks"), F.lit(2)) == 0).alias("held_out"),
        F.lit(True).alias("plain")))


class LicenceModel:
    """The fitted regression, its families in the order of its classes, and its cut."""

    def __init__(self, pipeline: PipelineModel, families: list[str], cut: float):
        self.pipeline, self.families, self.cut = pipeline, families, cut

    def judge(self, rows: DataFrame) -> DataFrame:
        """Adds the most likely licence and `probability`, that of not being unknown."""
        scored = self.pipeline.transform(rows).withColumn("chances", vector_to_array("probability"))
        known = F.slice("chances", 2, len(self.families) - 1)
        names = F.array(*map(F.lit, self.families[1:]))
        return scored.withColumns({
            "licence": F.element_at(names, F.array_position(known, F.array_max(known)).cast("int")),
            "probability": 1 - F.element_at("chances", 1)}).drop("chances", "features", "rawPrediction", "prediction")


def learn(docs: DataFrame) -> LicenceModel:
    families = [UNKNOWN, *NOTICES]
    label = F.array_position(F.array(*map(F.lit, families)), F.col("licence")) - 1
    rows = stored(examples(docs).withColumn("label", label.cast("double")), "licence-examples")
    n_plain = rows.where("plain AND NOT held_out").agg(F.sum("n")).first()[0] or 0
    share = min(1.0, UNKNOWN_WEIGHT / max(1, n_plain))
    weight = F.when(F.col("plain"), F.col("n") * share).otherwise(1.0)
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="marks", outputCol="features", numFeatures=2**14, binary=True),
        LogisticRegression(family="multinomial", regParam=5e-4, elasticNetParam=0.5, maxIter=60, weightCol="weight")])
    model = LicenceModel(pipeline.fit(rows.where("NOT held_out").withColumn("weight", weight)), families, 0.5)
    # Rounded, so that the exact percentile keeps few distinct values.
    high = model.judge(rows.where("held_out")).agg(
        F.percentile(F.round("probability", 4), 1 - FALSE_ALARMS, F.col("n"))).first()[0]
    model.cut = max(0.5, high or 0)
    return model


def words(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def compared_templates(spark: SparkSession) -> DataFrame:
    """One row with all templates: their grams, the names that each needs, and the names of
    other families, which it excludes."""
    every = sorted({name for names in NAMES.values() for name in names})
    own = F.create_map(*(x for family, names in NAMES.items() for x in (F.lit(family), words(names))))
    template = grams(F.col("text"))
    return templates(spark).select(F.struct(
        "licence", "kind", template.alias("grams"),
        F.array_intersect(template, words([*every, VERSION])).alias("needs"),
        F.array_except(words(every), own[F.col("licence")]).alias("excludes")).alias("template")).agg(
        F.collect_list("template").alias("templates"))


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """One row per paragraph taken for a licence: doc_id, paragraph, licence, probability,
    similarity, text. The template that has most in common with the paragraph and the
    lines around it names the licence; if none has enough, it is "unknown". So are
    paragraphs that name licences of several families, deny one, or only mention one.

    Texts that are null or blank have no paragraphs; repeated rows are each searched."""
    found = (model.judge(paragraphs_in_place(docs).withColumn("marks", marks(F.col("text"))))
             .where(F.col("probability") > model.cut).withColumn("grams", grams(F.col("text"))))
    known = compared_templates(docs.sparkSession)
    # Long lines have very many grams; only those that a template may ask for are compared.
    asked = F.array_union(F.flatten(F.transform("templates", lambda t: F.concat(t["grams"], t["excludes"]))),
                          words(DENIALS))
    found = (found.crossJoin(F.broadcast(known.withColumn("asked", asked)))
             .withColumn("n_grams", F.size("grams"))
             .withColumn("around_grams", F.array_intersect(grams(F.col("around")), "asked"))
             .withColumn("grams", F.array_intersect("grams", "asked")))

    def part(have: str, t: Column) -> Column:
        share = F.size(F.array_intersect(F.col(have), t["grams"])) / F.greatest(F.size(t["grams"]), F.lit(LEAST_GRAMS))
        return F.when(F.size(F.array_except(t["needs"], F.col(have))) == 0, share).otherwise(0.0)

    def fit(t: Column) -> Column:
        own, piece = part("grams", t), 2 * F.size(F.array_intersect("grams", t["grams"])) >= F.col("n_grams")
        # The lines around count only for a paragraph that is itself a piece of the notice.
        notice = F.when(piece, part("around_grams", t)).otherwise(own)
        grants = F.arrays_overlap(F.array_intersect(t["grams"], words(GRANTING)), F.col("around_grams"))
        similarity = (F.when(F.arrays_overlap("grams", t["excludes"]), 0.0)
                      .when(t["kind"] == "tag", own).when(t["kind"] == "heading", F.when(piece, own).otherwise(0.0))
                      .when(grants, notice).otherwise(0.0))
        return F.struct(similarity.alias("similarity"), own.alias("own"), t["licence"].alias("licence"))

    # Between equal templates, the one that the paragraph itself holds more of wins. The
    # generator keeps Spark from comparing again for each column taken from the result.
    best = F.array_max(F.transform("templates", fit))
    sure = (F.col("best.similarity") >= LEAST_SIMILARITY) & ~F.arrays_overlap("around_grams", words(DENIALS))
    return found.withColumn("best", F.explode(F.array(best))).select(
        "doc_id", "paragraph", F.when(sure, F.col("best.licence")).otherwise(UNKNOWN).alias("licence"),
        "probability", "best.similarity", "text")


def licences_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    return find_licences(docs, learn(docs))
