"""How far the sources of a language differ in the words they use.

Texts are cut into terms with one translation table: it lowers A to Z and blanks every other
ASCII character that is not a letter, so splitting at blanks leaves the terms.  All shares and
differences are whole numbers, so results don't depend on how the work is divided.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtime.llm.tasks import shuffle_width, slices, stored

SCALE = 1_000_000_000
#: Letters as lower case, bytes of other alphabets as they are, all else blank.
TABLE = bytes(c | 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
PIECE_BYTES = 1 << 20
#: Term counts that a task gathers before it adds them up, and sums that it holds before it sends them on.
GATHERED, HELD = 1_000_000, 2_000_000
#: Counts of terms in sources that are compared at a time; with many sources more, at least TERMS_PER_SOURCE terms for
#: each source, so that a tile takes in more than the sums it gives.
CELLS, TERMS_PER_SOURCE = 1 << 15, 4
COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("n", pa.int64()), ("docs", pa.int64())])


def terms(text: bytes) -> Counter:
    """How often each term occurs in the text; a very long text is cut between terms and counted piece by piece."""
    blanked = text.translate(TABLE)
    if len(blanked) <= PIECE_BYTES:
        return Counter(blanked.split())
    found, start = Counter(), 0
    while start < len(blanked):
        end = blanked.find(b" ", start + PIECE_BYTES)
        end = len(blanked) if end < 0 else end
        found.update(blanked[start:end].split())
        start = end
    return found


def term_counts(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs`` (documents with it), added up within tasks.

    Null columns are read as empty.  Every source has a row with the empty term, even if its texts have no terms.
    """
    def added(table: pa.Table) -> pa.Table:
        sums = table.group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("docs", "sum")])
        return sums.rename_columns(["lang", "source", "term", "n", "docs"]).select(COUNTS.names).cast(COUNTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = COUNTS.empty_table()
        for batch in batches:
            for part in slices(batch, text=2):
                names: list[bytes] = []
                counts: list[int] = []
                sizes = []
                for text in part.column(2).cast(pa.binary()).to_pylist():
                    found = terms(text or b"")
                    names += [b"", *found.keys()]
                    counts += [0, *found.values()]
                    sizes.append(len(found) + 1)
                row = np.repeat(np.arange(part.num_rows), sizes)
                rows = pa.table([part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row)), pa.array(names, pa.binary()),
                                 pa.array(counts, pa.int64()), pa.array(np.ones(len(row), np.int64))], schema=COUNTS)
                held = added(pa.concat_tables([held, added(rows)]))
                if held.num_rows > HELD:
                    yield from held.to_batches()
                    held = COUNTS.empty_table()
        yield from held.to_batches()
        pa.default_memory_pool().release_unused()

    texts = docs.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(n) for n, c in (("lang", lang_col), ("source", source_col), ("text", text_col))])
    return texts.mapInArrow(run, "lang string, source string, term binary, n long, docs long")


def vocabulary(counts: DataFrame, least_docs: int) -> DataFrame:
    """Occurrences of each language's kept terms: ``lang``, ``source``, ``term``, ``n`` and ``lang_n`` (in the whole language).

    A term is kept if it is in at least ``least_docs`` documents of the language.  The empty term marks every source.
    """
    width = shuffle_width(counts.sparkSession)
    own = counts.repartition(width, "lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    whole = Window.partitionBy("lang", "term")
    return own.withColumns({"lang_docs": F.sum("docs").over(whole), "lang_n": F.sum("n").over(whole)}).where(
        (F.col("lang_docs") >= least_docs) | (F.col("term") == F.lit(b""))).select("lang", "source", "term", "n", "lang_n")


def share(n: str, total: str, terms_: str = "terms") -> Column:
    """The smoothed share of a term, in parts of SCALE, as a whole number."""
    return F.expr(f"1 + cast({SCALE} as decimal(10,0)) * cast({n} + 2 as decimal(19,0)) div cast({total} + 2 * {terms_} as decimal(20,0))")


def difference(p: str, q: str) -> Column:
    """How much two shares differ, as a whole number."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed differences of every two sources of a language over the terms of one tile.

    Rows hold ``lang``, ``term``, ``at`` (the source's number from 0) and ``p``; those with an empty term say what a source gives to terms that it lacks.
    """
    rows = pa.Table.from_batches(batches)
    empty = np.asarray(rows.column("known")) == 0
    at, p = np.asarray(rows.column("at")), np.asarray(rows.column("p"))
    sources = int(empty.sum())
    missing = np.zeros(sources, np.int64)
    missing[at[empty]] = p[empty]
    names = rows.column("term").combine_chunks().filter(pa.array(~empty)).dictionary_encode()
    table = np.tile(missing[:, None], (1, len(names.dictionary)))
    table[at[~empty], np.asarray(names.indices)] = p[~empty]
    lang = rows.column("lang")[0].as_py()
    for a in range(sources - 1):
        # A few sources at a time, so that what is worked out stays as small as the tile.
        step = max(1, CELLS // max(1, table.shape[1]))
        sums = [((table[b: b + step] - table[a]) ** 2 // (table[b: b + step] + table[a])).sum(axis=1) for b in range(a + 1, sources, step)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * (sources - 1 - a), pa.string()), pa.array(np.full(sources - 1 - a, a)), pa.array(np.arange(a + 1, sources)), pa.array(np.concatenate(sums))],
            names=["lang", "a", "b", "value"])


pair_sums.__annotations__ = {"batches": Iterator[pa.RecordBatch], "return": Iterator[pa.RecordBatch]}


def divergence(docs: DataFrame, least_docs: int = 10, top_terms: int = 10, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Sources of a language compared with each other, and the terms that set each source apart.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (by value, largest first; ties by item in UTF-8 order).  Part ``pair``:
    item is each other source of the language, value their difference summed over all kept terms.  Part ``term``: item is
    one of the ``top_terms`` terms that the source uses more than the whole language does.  Null languages, sources and
    texts are read as empty; repeated rows count each; sources without any term are compared too.
    """
    kept = stored(vocabulary(term_counts(docs, lang_col, source_col, text_col), least_docs), "vocabulary")
    known = kept.where(F.col("term") != F.lit(b""))
    langs = known.groupBy("lang", "term").agg(F.max("lang_n").alias("n")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    sources = kept.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang", "left").fillna(0, ["terms", "lang_total"])
    sources = stored(sources.withColumns({
        "at": F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long") - 1,
        "sources": F.count("*").over(Window.partitionBy("lang")),
    }).withColumn("tiles", F.expr(f"greatest(1, least(terms * sources div {CELLS}, terms div ({TERMS_PER_SOURCE} * sources)))")), "sources")

    used = known.where("n > 0").join(sources, ["lang", "source"]).withColumn("p", share("n", "total"))
    own = used.withColumn("q", share("lang_n", "lang_total")).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), difference("p", "q").alias("value"))
    in_source = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    own = own.withColumn("rank", F.row_number().over(in_source)).where(F.col("rank") <= top_terms)

    # Sources that lack a term give it a share too; each tile gets it once instead of once for each term.
    missing = sources.where("terms > 0").withColumn("p", share("0", "total")).unionByName(
        sources.where("terms = 0").withColumn("p", F.lit(1).cast("long")))
    missing = missing.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("tile"), F.lit(b"").alias("term"), "at", "p", F.lit(0).alias("known"))
    cells = used.select("lang", F.pmod(F.xxhash64("term"), "tiles").alias("tile"), "term", "at", "p", F.lit(1).alias("known"))
    sums = cells.unionByName(missing).groupBy("lang", "tile").applyInArrow(pair_sums, "lang string, a long, b long, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = sums.select("lang", F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))), "value")
    name = sources.select("lang", "at", "source")
    pairs = both.join(name.withColumnRenamed("at", "a"), ["lang", "a"]).join(name.select("lang", F.col("at").alias("b"), F.col("source").alias("item")), ["lang", "b"])
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(in_source))
    return pairs.unionByName(own)
