from pyspark.sql import functions as F

from logfold.llm import licences


def test_licence_paragraphs_are_found_and_named(spark):
    """The texts are made up; the licence lines are common ones."""
    plain = [(i, f"Some story {i} about the sea.\nThe end of part {i * 7}.") for i in range(40)]
    rows = plain + [(100, "A text.\nReleased under the MIT License."), (101, "Licensed under CC BY-NC 4.0.\nMore."),
                    (102, "x\n\nLicensed under the Apache License, Version 2.0."), (103, None), (104, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = licences.learn(docs)
    found = {(r.doc_id, r.paragraph, r.licence) for r in licences.find_licences(docs, model).collect()}
    assert {f for f in found if f[2] != licences.UNKNOWN} == {(100, 1, "mit"), (101, 0, "cc-by-nc"), (102, 2, "apache-2.0")}
    assert licences.find_licences(docs.where("false"), model).count() == 0


def test_wrapped_notices_and_headings_are_confirmed(spark):
    """The stories are made up; the notices are common ones, wrapped as in source files."""
    notices = [
        ("gpl", "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU "
                "General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or"),
        ("gpl", "// SPDX-License-Identifier: GPL-2.0-only"), ("gpl", "SPDX-License-Identifier: GPL-2.0"),
        ("mit", "The MIT License (MIT)"), ("mit", "MIT License"),
        ("mit", " * Permission is hereby granted, free of charge,\n * to any person obtaining a copy\n * of this software"),
        ("apache-2.0", "you may not use this file\nexcept in compliance\nwith the License."),
        ("bsd", "Redistribution and use in source and binary forms,\nwith or without modification,\nare permitted provided"),
        ("mpl-2.0", "This Source Code Form is subject to the terms\nof the Mozilla Public\nLicense, v. 2.0."),
        ("cc-by", "This work is licensed under a\nCreative Commons Attribution 4.0\nInternational License."),
        ("cc-by-sa", "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0\nInternational License."),
        ("cc-by-nc", "This work is licensed under a Creative Commons\nAttribution-NonCommercial 4.0\nInternational License.")]
    plain = [(100 + i, f"Some story {i} about the sea.\nThe end of part {i * 7}.") for i in range(40)]
    docs = spark.createDataFrame([*((i, text) for i, (_, text) in enumerate(notices)), *plain], "doc_id long, text string")
    found = {}
    for r in licences.find_licences(docs, licences.learn(docs)).where("licence <> 'unknown'").collect():
        found.setdefault(r.doc_id, set()).add(r.licence)
    assert found == {i: {family} for i, (family, _) in enumerate(notices)}


def test_close_relatives_mentions_and_denials_are_told_apart(spark):
    """All lines are made up, after common notices."""
    lines = [
        ("lgpl", "GNU Lesser General Public License"), ("agpl", "GNU Affero General Public License"),
        ("lgpl", "SPDX-License-Identifier: LGPL-2.1-only"), ("isc", "SPDX-License-Identifier: ISC"),
        ("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser\nGeneral Public License "
                 "as published by the Free Software Foundation"),
        ("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
        ("cc-by-nd", "CC Attribution-NoDerivatives 4.0"), ("cc-by-nc-sa", "CC Attribution-NonCommercial-ShareAlike 4.0"),
        ("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0."), ("mit", "/* Made by A. Body. Released under the MIT License. */"),
        (None, "SPDX-License-Identifier: Zlib"), (None, "SPDX-License-Identifier: Made-Up-1.0\nSome text."),
        (None, "Mozilla Public License Version 1.1"),
        (None, "This program is not released under the MIT License."),
        (None, "This program isn't licensed under the GNU General Public License, version 3."),
        (None, "We discussed whether the MIT License is older than the Apache License."),
        (None, "The MIT License was first written for a window system many years ago."),
        (None, "The GNU General Public License, version 3, was published after a long debate.")]
    plain = [(100 + i, f"Some story {i} about the sea.\nThe end of part {i * 7}.") for i in range(40)]
    docs = spark.createDataFrame([*((i, text) for i, (_, text) in enumerate(lines)), *plain], "doc_id long, text string")
    found = {}
    for r in licences.find_licences(docs, licences.learn(docs)).where("licence <> 'unknown'").collect():
        found.setdefault(r.doc_id, set()).add(r.licence)
    assert found == {i: {family} for i, (family, _) in enumerate(lines) if family}


def test_every_paragraph_counts_in_learning(spark):
    """The texts are made up."""
    docs = spark.range(6000).selectExpr("id AS doc_id", "concat('The sea was calm.\n\nPart ', id) AS text")
    docs = docs.unionByName(spark.createDataFrame([(-1, "A permission.\nNear it."), (-2, None)], "doc_id long, text string"))
    assert licences.examples(docs).where("plain").agg({"n": "sum"}).first()[0] == 12_000


def test_learning_and_finding_run_no_python_on_executors(spark, capsys):
    docs = spark.createDataFrame([(1, "Plain words of a story.\nReleased under the MIT License.")], "doc_id long, text string")
    for frame in (licences.examples(docs), licences.paragraphs_in_place(docs).select(licences.marks(F.col("text")))):
        frame.explain()
        plan = capsys.readouterr().out
        assert "Project" in plan and "Arrow" not in plan and "Python" not in plan


def test_marks_are_distinct_known_words_and_pairs_in_order(spark):
    texts = ["the MIT License, the\tmit_license!", "", None, "Zebra crossing", " license"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(licences.marks(F.col("text"))).collect()
    assert [r[0] for r in rows] == [["license", "mit", "mit license", "the", "the mit"], [], [], [], ["license"]]
