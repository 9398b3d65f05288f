"""Remove repeated lines, also slightly changed ones.

Lines are compared after lower-casing and squeezing white space.  Each distinct
line gets MinHashes in bands, a long one of its pairs of neighbouring words, a short one of its pairs of characters
and their rough places.  Lines that agree in a whole band are brought together.  Their edit similarity decides, at once
for short lines, which travel with their text, and of all
lines that are connected this way the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime.llm.components import components
from leadtime.llm.fingerprints import LINKS, mixed, spanning_links
from leadtime.llm.tasks import exchange, raw_text, settled, shuffle_width, slices, stored

#: Bands of MinHashes, and MinHashes in each, for pairs of words.
BANDS, ROWS = 20, 3
#: The same for pairs of characters, which unlike lines share more often.
SHORT_BANDS, SHORT_ROWS = 80, 4
#: Two pairs of characters are the same only within a stretch of so many characters; each band cuts lines at other places.
STRETCH = 24
#: Lines of ``LONG`` bytes and more are compared by pairs of words, lines under ``SHORT`` bytes by pairs of characters.
#: The ranges overlap by more than a fifth, so two similar lines always share one.
LONG, SHORT = 40, 56
#: Bytes kept of a band's hash.
BAND_BYTES = 6
#: How much further the search looks in each round after the first.
REACH = 64
SIMILARITY = 0.8
#: Characters by which two lines are matched again behind a difference, and how far apart these may lie: two attempts.
PIECES = ((6, 32), (12, 1 << 20))
LINE = np.dtype([("key", "<u8"), ("line", "<u8"), ("size", "<u4"), ("group", "<u8")])
SHORT_LINE = np.dtype([("key", "<u8"), ("line", "<u8"), ("size", "u1"), ("words", "u1", SHORT - 1)])
NO_ID = np.iinfo(np.int64).max


def normal(line: str) -> str:
    return " ".join(line.lower().split())


def line_key(line: str) -> int:
    """A signed 64-bit hash of a normal line."""
    return np.uint64(xxhash.xxh3_64_intdigest(line)).astype(np.int64).item()


def shared_start(a: str, b: str) -> int:
    """How many characters two texts have in common at their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def rough_distance(a: str, b: str, most: float, piece: int, drift: int) -> int:
    """At least the edit distance, and often not much more: jumps from one common piece to the next.

    Gives up beyond ``most``, with a number above it.
    """
    total = 0
    while total <= most:
        start = shared_start(a, b)
        a, b = a[start:], b[start:]
        if not a or not b:
            return total + len(a) + len(b)
        for skip in range(0, min(len(a), int(most) - total + 1), piece // 2):
            at = b.find(a[skip: skip + piece], 0, skip + piece + min(drift, int(most) - total))
            if at >= 0:
                break
        else:
            return total + max(len(a), len(b))
        total += max(skip, at)
        a, b = a[skip:], b[at:]
    return total


def edit_distance(a: str, b: str, most: float = float("inf")) -> int:
    """Levenshtein distance: common ends are cut off, the rest takes one step on a row of bits per character.

    Stops where the distance is sure to exceed ``most``, with a number above it.
    """
    start = shared_start(a, b)
    a, b = a[start:], b[start:]
    end = shared_start(a[::-1], b[::-1])
    a, b = a[: len(a) - end], b[: len(b) - end]
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, char in enumerate(a):
        places[char] = places.get(char, 0) | 1 << i
    every, top = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance, left = every, 0, len(a), len(b)
    for char in b:
        match = places.get(char, 0)
        flat = (((match & up) + up) ^ up) | match | down
        rise, fall = down | ~(flat | up) & every, up & flat
        distance += bool(rise & top) - bool(fall & top)
        left -= 1
        if distance - left > most:
            return distance - left
        rise, fall = (rise << 1 | 1) & every, fall << 1 & every
        up, down = fall | ~(flat | rise) & every, rise & flat
    return distance


def similar(a: str, b: str) -> bool:
    """Whether at most a fifth of the longer line has to be edited."""
    longer = max(len(a), len(b))
    most = (1 - SIMILARITY) * longer + 1e-9
    return abs(len(a) - len(b)) <= (1 - SIMILARITY) * longer and (
        any(rough_distance(a, b, most, *way) <= most for way in PIECES) or edit_distance(a, b, most) <= most)


def occurrences(docs: DataFrame, sketched: bool = False) -> DataFrame:
    """Every line with a word: ``doc``, ``tag``, ``at`` (its number) and ``line`` (hash).

    If asked for, also what the search needs: ``size`` (characters), ``bands`` of a long line and ``words``, the text of a short one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for part in slices(batch, text=2, limit=1 << 20):
                row, at, keys, lines = [], [], [], []
                for i, text in enumerate(part.column(2).to_pylist()):
                    for number, line in enumerate((text or "").split("\n")):
                        if words := line.lower().split():
                            row.append(i)
                            at.append(number)
                            lines.append(" ".join(words))
                            keys.append(digest(lines[-1]))
                place = pa.array(row, pa.int64())
                columns = [part.column(0).take(place), part.column(1).take(place), pa.array(at, pa.int32()),
                           pa.array(np.array(keys, np.uint64).view(np.int64))]
                if sketched:
                    columns += sketches(lines)
                yield pa.RecordBatch.from_arrays(columns, names=["doc", "tag", "at", "line", "size", "bands", "words"][: len(columns)])

    return docs.mapInArrow(run, "doc long, tag long, at int, line long" + ", size int, bands binary, words string" * sketched)


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word in the UTF-8 bytes of lines that end in a space each, and the number of words per line.

    Characters of three bytes and more start a word of their own, since their scripts often have no spaces.
    """
    starts = data >= 0xE0
    starts[0] = True
    starts[1:] |= data[:-1] == 0x20
    first = np.flatnonzero(starts)
    place = np.arange(len(data)) - np.repeat(first, np.diff(np.append(first, len(data))))
    # A byte counts by its value and its place in the word; few words are longer than the table, which then repeats.
    table = mixed(np.arange(1, (1 << 14) + 1, dtype=np.uint64))
    hashes = np.add.reduceat(table[(place & 63) << 8 | data], first)
    return hashes, np.diff(np.searchsorted(first, ends), prepend=0)


def bands(grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``BAND_BYTES`` bytes for each band of MinHashes, for each run of ``grams`` (one gram at least)."""
    grams = (mixed(grams) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum(sizes) - sizes
    out = np.stack([band(grams, starts, factors, i) for i, factors in enumerate(odd_factors(BANDS, ROWS))], axis=1)
    return np.ascontiguousarray(out.view(np.uint8).reshape(len(sizes), BANDS, 8)[:, :, :BAND_BYTES]).reshape(len(sizes), -1)


def odd_factors(bands: int, rows: int) -> np.ndarray:
    return np.random.default_rng(5).integers(0, 1 << 31, (bands, rows), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def band(grams: np.ndarray, starts: np.ndarray, factors: np.ndarray, number: int) -> np.ndarray:
    """One hash of the MinHashes by all ``factors``, for each run of 32-bit ``grams``."""
    key = np.full(len(starts), number, np.uint64)
    for factor in factors:
        key = mixed(key + np.minimum.reduceat(grams * factor, starts))
    return key


def sketches(lines: list[str]) -> list[pa.Array]:
    """Columns ``size``, ``bands`` and ``words`` of normal lines; see ``occurrences``."""
    raw = [line.encode("utf-8", "surrogatepass") + b" " for line in lines]
    sizes = np.array([len(x) for x in raw], np.int64) - 1
    long = np.flatnonzero(sizes >= LONG)
    found: list[bytes | None] = [None] * len(lines)
    if len(long):
        data = np.frombuffer(b"".join([raw[i] for i in long]), np.uint8)
        words, counts = word_hashes(data, np.cumsum(sizes[long] + 1))
        following = np.append(words[1:], np.uint64(0))
        following[np.cumsum(counts) - 1] = 0
        for i, own in zip(long.tolist(), bands(words * np.uint64(3) + following, counts), strict=True):
            found[i] = own.tobytes()
    return [pa.array([len(x) for x in lines], pa.int32()), pa.array(found, pa.binary()),
            pa.array([x if size < SHORT else None for x, size in zip(lines, sizes.tolist(), strict=True)], pa.string())]


def short_bands(lines: list[str]) -> Iterator[np.ndarray]:
    """For each of ``SHORT_BANDS`` bands, a hash of every line."""
    sizes = np.array([len(x) for x in lines]) + 1
    starts = np.cumsum(sizes) - sizes
    chars = np.frombuffer((" ".join(lines) + " ").encode("utf-32-le"), np.uint32).astype(np.uint64)
    before = np.append(chars[-1:], chars[:-1])  # a line begins after a space, too
    place = np.arange(len(chars)) - np.repeat(starts, sizes)
    pairs = mixed(before << np.uint64(21) | chars)
    for number, factors in enumerate(odd_factors(SHORT_BANDS, SHORT_ROWS)):
        stretch = (place + number * STRETCH // SHORT_BANDS) // STRETCH
        grams = (mixed(pairs + stretch.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)
        yield band(grams, starts, factors, number)


class ShortLines:
    """Different lines of fewer than ``SHORT`` bytes, for many comparisons at a time."""

    def __init__(self, lines: list[str]):
        self.size = np.array([len(x) for x in lines], np.int64)
        self.chars = np.zeros((len(lines), 64), np.uint32)
        used = np.arange(64) < self.size[:, None]
        self.chars[used] = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
        kind = (mixed(self.chars[used].astype(np.uint64)) & np.uint64(31)).astype(np.int64)
        self.letters = np.bincount(np.repeat(np.arange(len(lines)), self.size) * 32 + kind, minlength=32 * len(lines)).astype(np.int8).reshape(-1, 32)

    def similar(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``similar`` for each pair of line numbers.  Lengths and letters rule most pairs out."""
        sizes = self.size[a], self.size[b]
        most, apart = (1 - SIMILARITY) * np.maximum(*sizes), np.abs(sizes[0] - sizes[1])
        out = np.zeros(len(a), bool)
        left = np.flatnonzero(apart <= most)
        for at in range(0, len(left), 1 << 12):
            part = left[at: at + (1 << 12)]
            # An edit changes at most one letter for another.
            change = np.abs(self.letters[a[part]] - self.letters[b[part]]).sum(axis=1, dtype=np.int32)
            part = part[change + apart[part] <= 2 * (most[part] + 1e-9)]
            if len(part):
                out[part] = self.distance(a[part], b[part]) <= most[part] + 1e-9
        return out

    def distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``edit_distance`` for each pair of line numbers."""
        chars, others, ends, one = self.chars[a], self.chars[b], self.size[b], np.uint64(1)
        top = one << (self.size[a] - 1).astype(np.uint64)
        up, down, distance = np.full(len(a), ~np.uint64(0)), np.zeros(len(a), np.uint64), self.size[a]
        for i in range(ends.max(initial=0)):
            match = np.packbits(chars == others[:, i, None], axis=1, bitorder="little").view("<u8").ravel()
            flat = (((match & up) + up) ^ up) | match | down
            rise, fall = down | ~(flat | up), up & flat
            distance += (i < ends) * (((rise & top) != 0).astype(np.int64) - ((fall & top) != 0))
            rise, fall = rise << one | one, fall << one
            up, down = fall | ~(flat | rise), rise & flat
        return distance


def short_links(lines: DataFrame) -> DataFrame:
    """Similar pairs ``a``, ``b`` of short lines, which connect all similar ones that agree in a band."""
    def spread(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for at in range(0, batch.num_rows, 1 << 14):
            part = batch.slice(at, 1 << 14)
            words = part.column(1).to_pylist()
            raw = [x.encode() for x in words]
            out = np.zeros(len(words), SHORT_LINE)
            out["line"], out["size"] = np.asarray(part.column(0)).view(np.uint64), [len(x) for x in raw]
            out["words"] = np.frombuffer(b"".join([x.ljust(SHORT - 1, b"\0") for x in raw]), np.uint8).reshape(len(raw), -1)
            for out["key"] in short_bands(words):
                yield out

    def link(records: np.ndarray) -> Iterator[pa.RecordBatch]:
        records = records[np.lexsort((records["line"], records["key"]))]
        line, first, number = np.unique(records["line"], return_index=True, return_inverse=True)
        own = ShortLines([words.tobytes()[:size].decode() for words, size in zip(records["words"][first], records["size"][first].tolist(), strict=True)])
        i, j = spanning_links(records["key"], number, 0, own.similar)
        line = line.view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(line[number[i]]), pa.array(line[number[j]])], names=["a", "b"])

    return exchange(lines.where("words is not null").select("line", "words"), spread, link, LINKS, SHORT_LINE).distinct()


def unlike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of records cannot be similar, by their lengths."""
    sizes = a["size"].astype(np.int64), b["size"].astype(np.int64)
    return np.abs(sizes[0] - sizes[1]) > (1 - SIMILARITY) * np.maximum(*sizes)


def candidates(lines: DataFrame, start: int = 0) -> DataFrame:
    """Pairs ``a``, ``b`` of long lines that agree in a band and are not ``unlike``.

    ``start`` 0: links that span each band's connected lines.  Otherwise pairs of different ``group`` that lie
    ``start`` to ``start * REACH`` - 1 places apart in their band; a pair of a line with itself says that some lie further apart.
    """
    def spread(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for at in range(0, batch.num_rows, 1 << 14):
            part = batch.slice(at, 1 << 14)
            out = np.zeros(part.num_rows, LINE)
            out["line"], out["group"] = (np.asarray(part.column(i)).view(np.uint64) for i in (0, 3))
            out["size"] = np.asarray(part.column(1))
            keys = np.zeros((part.num_rows, BANDS, 8), np.uint8)
            keys[:, :, 8 - BAND_BYTES:] = raw_text(part.column(2))[0].reshape(part.num_rows, BANDS, BAND_BYTES)  # shares are told by the upper bytes
            keys[:, :, 1] = np.arange(BANDS)
            for out["key"] in keys.view("<u8")[:, :, 0].T:
                yield out

    def link(records: np.ndarray) -> Iterator[pa.RecordBatch]:
        records = records[np.lexsort((records["line"], records["key"]))]
        keys, line = records["key"], np.ascontiguousarray(records["line"]).view(np.int64)
        if not start:
            i, j = spanning_links(keys, records, 0, lambda a, b: ~unlike(a, b))
            yield pa.RecordBatch.from_arrays([pa.array(line[i]), pa.array(line[j])], names=["a", "b"])
            return
        for step in range(start, start * REACH + 1):
            at = np.flatnonzero(keys[:-step] == keys[step:])
            at = at[records["group"][at] != records["group"][at + step]]
            if not len(at):
                continue
            if step == start * REACH:
                yield pa.RecordBatch.from_arrays([pa.array(line[at[:1]])] * 2, names=["a", "b"])
                return
            near = at[~unlike(records[at], records[at + step])]
            yield pa.RecordBatch.from_arrays([pa.array(line[near]), pa.array(line[near + step])], names=["a", "b"])

    pairs = exchange(lines.where("bands is not null").select("line", "size", "bands", "group"), spread, link, LINKS, LINE)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def verified(pairs: DataFrame, firsts: DataFrame, docs: DataFrame) -> DataFrame:
    """``pairs`` with ``ok``: whether their lines are similar.  Texts are read once more for the lines that occur in pairs."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct().join(firsts, "line")
    # Stored, so that Spark knows its size and moves the texts only if it is large.
    places = stored(wanted.groupBy("first.doc", "first.tag")
                    .agg(F.collect_list(F.struct(F.col("first.at").alias("at"), "line")).alias("places")), "line-places")

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(place["line"], normal(lines[place["at"]]))
                     for text, places in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                     for lines in [text.split("\n")] for place in places]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int64()), pa.array([t for _, t in found], pa.string())],
                                             names=["line", "words"])

    # Rows that are there twice would give each line twice.
    texts = stored(docs.join(places, ["doc", "tag"]).select("text", "places").mapInArrow(pick, "line long, words string")
                   .groupBy("line").agg(F.min("words").alias("words")), "line-texts")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = [similar(x, y) for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(ok, pa.bool_())], names=["a", "b", "ok"])

    both = (pairs.join(texts.select(F.col("line").alias("a"), F.col("words").alias("x")), "a")
            .join(texts.select(F.col("line").alias("b"), F.col("words").alias("y")), "b"))
    # Few bytes take long to compare, so the pairs are spread by their number and not by their size.
    spread = both.select("a", "b", "x", "y").repartition(shuffle_width(docs.sparkSession))
    return settled(spread.mapInArrow(judge, "a long, b long, ok boolean"))


def line_groups(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """``line`` and ``group`` of all distinct lines that are connected to others by similar pairs.

    Links of short lines are similar pairs already.  Links that span the candidates of long lines are verified first.
    Where one of them fails, other pairs may still connect the same lines.  So all long lines with a candidate are searched again, in rounds that look further and further
    within a band, and only between groups that the rounds before have not joined.
    """
    firsts = lines.select("line", "first")
    checked = verified(settled(candidates(lines.withColumn("group", F.lit(0).cast("long")))), firsts, docs)
    groups = components(checked.where("ok").select("a", "b").unionByName(short_links(lines)))
    failed = checked.where("not ok").select("a", "b")
    if failed.isEmpty():
        return groups.select(F.col("node").alias("line"), F.col("component").alias("group"))
    # Lines without a candidate can be left out.
    paired = checked.select(F.explode(F.array("a", "b")).alias("line")).distinct()
    again = settled(lines.join(paired, "line", "left_semi").select("line", "size", "bands"))
    start, further = 1, True
    while further:
        own = again.join(groups.select(F.col("node").alias("line"), F.col("component").alias("group")), "line", "left")
        found = settled(candidates(own.withColumn("group", F.coalesce("group", "line")), start))
        further = not found.where("a = b").isEmpty()
        checked = verified(found.where("a != b").join(failed, ["a", "b"], "left_anti"), firsts, docs)
        more = checked.where("ok").select("a", "b")
        if not more.isEmpty():
            # Every line of a group already points to its first one, so only the new links take further rounds.
            groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
        failed = settled(failed.unionByName(checked.where("not ok").select("a", "b")))
        start *= REACH
    return groups.select(F.col("node").alias("line"), F.col("component").alias("group"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the first of all equal or similar lines left in the texts; adds ``n_lines`` and ``n_removed``.

    First means in the row with the smallest id (null ids last), then the furthest forward.  Lines without a word
    stay where they are.  Null texts stay null.  Rows with the same id and text count as one, so both keep the same
    lines; rows with the same id and different texts follow one another by checksum.  Other columns are kept.
    """
    tag = F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    doc = F.coalesce(F.col(id_col).cast("long"), F.lit(int(NO_ID)))
    texts = docs.select(doc.alias("doc"), tag.alias("tag"), F.col(text_col).alias("text")).where("text is not null")
    place = F.struct("doc", "tag", "at")
    lines = stored(occurrences(texts, sketched=True).groupBy("line")
                   .agg(F.min(place).alias("first"), F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("size", "bands", "words")]), "distinct-lines")
    groups = settled(line_groups(lines, texts))
    grouped = lines.join(groups, "line", "left").where("n > 1 or group is not null").withColumn("group", F.coalesce("group", "line"))
    keep = grouped.groupBy("group").agg(F.min("first").alias("keep"))
    repeated = grouped.join(keep, "group").select("line", "keep")
    removed = stored(occurrences(texts).join(repeated, "line").where(place != F.col("keep"))
                     .groupBy("doc", "tag").agg(F.collect_set("at").alias("gone")), "repeated-lines")

    def cut(texts: pa.Array, gone: pa.Array) -> pa.StructArray:
        out = []
        for text, drop in zip(texts.to_pylist(), gone.to_pylist(), strict=True):
            parts = [] if text is None else text.split("\n")
            drop = set(drop or ())
            out.append((text if not drop else "\n".join([x for i, x in enumerate(parts) if i not in drop]), len(parts), len(drop)))
        kept, sizes, drops = zip(*out, strict=True) if out else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(sizes, pa.int64()), pa.array(drops, pa.int64())],
                                          ["kept", "n_lines", "n_removed"])

    cut.__annotations__ = {"texts": pa.Array, "gone": pa.Array, "return": pa.Array}
    cutter = F.arrow_udf(cut, "kept string, n_lines long, n_removed long")
    # One column holds the whole row, so no name can clash.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), doc.alias("doc"), tag.alias("tag"))
    out = rows.join(removed, ["doc", "tag"], "left").select("row", cutter(F.col("row")[text_col], F.col("gone")).alias("cut"))
    return out.select(*[F.col("cut.kept").alias(c) if c == text_col else F.col("row")[c].alias(c)
                        for c in docs.columns if c not in ("n_lines", "n_removed")], "cut.n_lines", "cut.n_removed")
