"""Licence notices in texts, found by votes on diagonals.

Every run of three words of every text is joined with the same runs of the known
notices. A hit lies on the diagonal "position in the text minus position in the
notice"; a notice that stands in the text whole has all of its hits on one
diagonal, and one with words put in or left out has them on neighbouring ones.
Neighbouring diagonals are merged, and a span counts if enough of the notice is
there. The notices are constants of the library, so the table of their runs is
small and is sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.llm import words
from transitlens.llm.tables import read

RUN = 3
#: Phrases that name a licence; they count only word for word.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Notices of common licences (their usual wording); most of a notice is enough.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files, to deal in the Software without restriction, including without limitation the rights to use, "
    "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software": "mit",
    "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License. "
    "You may obtain a copy of the License at": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation, either version 3 of the License": "gpl-3",
    "licensed under the GNU General Public License, version 3": "gpl-3",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "all rights reserved": "all-rights-reserved",
}
#: Share of a notice's word runs that must be there.
LEAST_SHARE = 0.6
#: Words put in or left out between two parts of one notice.
LARGEST_SHIFT = 4


def _runs(notices: dict[str, str], exact: bool, first_id: int) -> list[tuple]:
    rows = []
    for i, part in enumerate(words.words(pa.array([t]), words.ALPHANUMERIC) for t in notices):
        runs = words.shingles(next(iter(part)).hashes, RUN).view(np.int64).tolist()
        label = list(notices.values())[i]
        rows += [(gram, first_id + i, at, len(runs), label, exact) for at, gram in enumerate(runs)]
    return rows


def notice_runs(spark: SparkSession) -> DataFrame:
    """One row for each three-word run of each phrase and notice."""
    return spark.createDataFrame(_runs(PHRASES, True, 0) + _runs(NOTICES, False, len(PHRASES)),
                                 "gram long, notice int, at int, runs int, label string, exact boolean")


def _text_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's runs with their positions, and a row without a run that has its number of words."""
    names = ["row", "doc_id", "gram", "position"]
    for batch in batches:
        rows = batch.column(0).to_numpy()
        for part in words.words(batch.column(2), words.ALPHANUMERIC):
            counts = np.diff(part.first)
            own = slice(part.row, part.row + len(counts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[own]), batch.column(1)[own], pa.nulls(len(counts), pa.int64()), pa.array(counts, pa.int64())], names)
            text = np.repeat(np.arange(len(counts)), counts)
            grams = words.shingles(part.hashes, RUN).view(np.int64)
            inside = np.flatnonzero(text[:len(grams)] == text[RUN - 1:]) if len(grams) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[own][text[inside]]), pa.nulls(len(inside), pa.int64()), pa.array(grams[inside]),
                 pa.array(inside - part.first[:-1][text[inside]], pa.int64())], names)


def license_spans(docs: DataFrame) -> DataFrame:
    """(row, doc_id, n_words, spans) for each row of `docs` (doc_id, text); other columns are ignored.

    spans lists what was found as structs (start, end, label, exact, share): word positions
    from 0, end exclusive; `exact` for phrases, which stand there word for word. Words are
    runs of letters, digits and characters beyond ASCII, without regard to the case of A-Z.
    A null text is an empty one; rows that repeat an id, or lack one, have results of their own.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    runs = numbered.mapInArrow(_text_runs, "row long, doc_id long, gram long, position long")
    known = F.broadcast(notice_runs(docs.sparkSession))
    hits = runs.join(known, "gram", "left").where("notice is not null or gram is null")
    diagonals = hits.groupBy("row", "notice", (F.col("position") - F.col("at")).alias("diagonal")).agg(
        F.max("doc_id").alias("doc_id"), F.max("position").alias("last"), F.min("position").alias("start"),
        F.collect_set("at").alias("found"), F.max("runs").alias("runs"), F.max("label").alias("label"), F.max("exact").alias("exact"))
    in_order = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > LARGEST_SHIFT, F.lit(True))
    merged = (diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("span", F.sum("apart").over(in_order)).groupBy("row", "notice", "span")
              .agg(F.max("doc_id").alias("doc_id"), F.max("last").alias("last"), F.min("start").alias("start"),
                   F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("found"),
                   F.max("runs").alias("runs"), F.max("label").alias("label"), F.max("exact").alias("exact")))
    share = F.col("found") / F.col("runs")
    verified = F.when(F.col("exact"), share == 1).otherwise(share >= LEAST_SHARE)
    span = F.struct("start", (F.col("last") + RUN).alias("end"), "label", "exact", share.alias("share"))
    return merged.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max(F.when(F.col("notice").isNull(), F.col("last"))).alias("n_words"),
        F.sort_array(F.collect_list(F.when(verified, span))).alias("spans"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and notices of the stored documents."""
    exact = F.filter("spans", lambda s: s.exact)
    listed = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s.label))), ",")
    return license_spans(read(spark, tables, "documents")).select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda s: s.start)).alias("first_word"),
        F.array_max(F.transform(exact, lambda s: s.start)).alias("last_word"),
        listed(exact).alias("base_labels"), listed("spans").alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s.share)), F.lit(0.0)).alias("score"), "spans")
