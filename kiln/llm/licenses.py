"""License notices in texts, found by voting on diagonals.

All runs of ``GRAM`` words of a text are hashed and joined to their positions in
the notices below.  A copied notice puts its hits on one diagonal (text position
less notice position); an edit moves the rest to a neighbouring one.  Hits are
counted by diagonal, neighbouring diagonals are merged, and a span is accepted if
its hits cover enough of the notice's words.  Exact phrases that name a license
count on their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm import arrays
from kiln.llm.stored import stored
from kiln.session import read_table

GRAM = 3
#: Diagonals this far apart belong to one copy.
DRIFT = 3
LEAST_COVER = 0.75
#: Everything but letters, digits and characters beyond ASCII parts words.
_BREAKS = bytes(b for b in range(128) if not chr(b).isalnum())

#: Phrases that name a license, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Usual notices, and their labels.
NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("apache-2.0", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
]


def _hashed(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = arrays.lower(data)
    starts, ends, first = arrays.word_bounds(data, bounds, _BREAKS)
    return arrays.Hashes(data).of(starts, ends), first


def _words_of(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return _hashed(data, np.array([0, len(data)]))[0]


def _phrase_places(words: np.ndarray, last: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """First words of every place where a phrase stands inside one text; last[i] ends the text of word i."""
    at = np.flatnonzero(words == phrase[0])
    for k in range(1, len(phrase)):
        at = at[at + k < len(words)]
        at = at[words[at + k] == phrase[k]]
    return at[at + len(phrase) <= last[at]]


def _read(notice_grams: np.ndarray):
    """Per text: words, phrase places by label, and the word runs that some notice has."""
    near = np.zeros(1 << 16, bool)
    near[(notice_grams & np.uint64(0xFFFF)).astype(np.int64)] = True
    phrases = [(label, _words_of(phrase)) for phrase, label in PHRASES.items()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in arrays.slices(batches):
            words, first = _hashed(data, bounds)
            last = np.repeat(first[1:], np.diff(first))
            grams = arrays.shingles(words, GRAM)
            hits = np.flatnonzero(near[(grams & np.uint64(0xFFFF)).astype(np.int64)])
            hits = hits[hits + GRAM <= last[hits]]
            places = [[] for _ in range(rows.num_rows)]
            for label, phrase in phrases:
                at = _phrase_places(words, last, phrase)
                for text, word in zip((np.searchsorted(first, at, "right") - 1).tolist(), at.tolist()):
                    places[text].append({"word": word - int(first[text]), "label": label})
            ends = np.searchsorted(hits, first)
            owner = np.repeat(np.arange(rows.num_rows), np.diff(ends))
            runs = pa.StructArray.from_arrays([pa.array(hits - first[owner]), pa.array(grams[hits].view(np.int64))], ["word", "gram"])
            yield pa.RecordBatch.from_arrays([
                rows.column(0), pa.array(np.diff(first)), pa.array(places, pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))),
                pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), runs)], ["doc_id", "n_words", "phrases", "runs"])
    return run


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_words, phrases, notices) for every row.

    phrases lists each place of a phrase (word, label); notices lists each copied
    notice (label, first_word, last_word, cover), where cover is the share of its
    words.  Words count from 0.  Both lists are empty for a null or empty text.
    Other columns are ignored; repeated ids are read row by row.
    """
    spark = docs.sparkSession
    places = [(n, label, k, int(gram), len(words)) for n, (label, text) in enumerate(NOTICES)
              for words in [_words_of(text)] for k, gram in enumerate(arrays.shingles(words, GRAM).view(np.int64))]
    grams = np.array(sorted({p[3] for p in places}), np.int64).view(np.uint64)
    read = stored(arrays.columns(docs, id_column, text_column).mapInArrow(
        _read(grams), "doc_id long, n_words long, phrases array<struct<word:long,label:string>>, runs array<struct<word:long,gram:long>>",
    ).withColumn("row", F.expr("uuid()")), "license-words")

    notices = F.broadcast(spark.createDataFrame(places, "notice int, label string, place long, gram long, size int"))  # a few hundred rows
    hits = read.select("row", F.inline("runs")).join(notices, "gram").withColumn("diagonal", F.col("word") - F.col("place"))
    votes = hits.groupBy("row", "notice", "label", "size", "diagonal").agg(F.collect_set("place").alias("places"), F.min("word").alias("first"), F.max("word").alias("last"))
    in_order = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > DRIFT, F.lit(True))
    merged = votes.withColumn("copy", F.sum(apart.cast("int")).over(in_order)).groupBy("row", "notice", "label", "size", "copy").agg(
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"), F.min("first").alias("first_word"), (F.max("last") + GRAM - 1).alias("last_word"))
    covered = F.size(F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + GRAM - 1)))))
    found = merged.withColumn("cover", covered / F.col("size")).where(F.col("cover") >= LEAST_COVER).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "last_word", "label", "cover"))).alias("notices"))
    empty = F.array().cast("array<struct<first_word:bigint,last_word:bigint,label:string,cover:double>>")
    return read.join(found, "row", "left").select("doc_id", "n_words", "phrases", F.coalesce("notices", empty).alias("notices"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = find_licenses(read_table(spark, tables_dir, "documents"))
    base = F.array_sort(F.array_distinct("phrases.label"))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"), F.array_join(F.array_sort(F.array_union(base, F.col("notices.label"))), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.cover"), F.lit(0.0))).alias("score"))
