"""Personal identifiers: fixed formats, and others that stand in the same contexts.

Fixed formats (e-mail and IP addresses, card and phone numbers) are found in one
pass over whole texts.  They seed a bootstrapping step: the words before an
identifier are a pattern, the identifier is its instance, and Spark scores the
graph of patterns and instances in turns.  A pattern is as reliable as the mean
score of its different instances, and an instance as its best pattern; patterns
that end up reliable and widespread mark the tokens after them, whatever their
characters or length, as further identifiers.  Only patterns with enough trusted
instances can become reliable, so each turn reads the texts again for all tokens
after these, and for the other places of the instances found; without any such
pattern it ends.  Hashes of patterns and instances are written, no plain values.

Defined cases: null and empty texts have no spans.  Spans count characters (code
points), the end is exclusive.  Matches of one kind never overlap; a match that
fails its check is dropped and not tried again from a later start.  Repeated rows
each get their own result if their texts agree.  Other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read
from strata.sources.tables import keep

KINDS = ("email", "ip", "card", "phone")
#: Different instances that a pattern needs, and the share of them that must be trusted.
LEAST_INSTANCES = 20
RELIABLE = 0.5
TURNS = 3
#: Characters that the pattern before an identifier is taken from.
CONTEXT_CHARS = 64
#: Slots of the table that tells tasks which hashes to look for; clashes are sorted out afterwards.
SLOT_BITS = 22
SLOTS = 1 << SLOT_BITS
#: Last characters of a word that its slot depends on, besides its length.
SLOT_CHARS = 4
#: Characters of the texts that are searched together.
BLOCK_CHARS = 1 << 18
#: Whether a character is white space; none is from the last entry on.
SPACES = np.array([chr(c).isspace() for c in range(0x3002)])

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PIECE = re.compile(r"""[^\s=:"']+""")
_UNSPACED = re.compile(r"\S+")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def fixed_formats(text: str) -> list[Span]:
    """Spans of all kinds, by kind and start."""
    spans = list(_emails(text))
    if not _DIGIT.search(text):
        return spans
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_DIGIT.findall(m[0])) <= 15:
                spans.append(("phone", *m.span()))
    return spans


def _folded(text: str) -> str:
    """The text in lower case with spaces for quotes, every character in its place."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return low.replace('"', " ").replace("'", " ")


def _pattern(folded: str, start: int) -> str:
    """The words before a place: the last one if it ends in = or :, else the last two."""
    words = folded[max(0, start - CONTEXT_CHARS) : start].rsplit(None, 2)
    return words[-1] if words and words[-1][-1] in "=:" else " ".join(words[-2:])


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) >> 1


def _chars(text: str) -> np.ndarray:
    """Code points, in one byte each if they fit."""
    try:
        return np.frombuffer(text.encode("latin-1"), np.uint8)
    except UnicodeEncodeError:
        return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _slots(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Slot of each word chars[start:end], by its length and last characters."""
    sizes = ends - starts
    mixed = sizes.astype(np.uint64)
    for back in range(1, SLOT_CHARS + 1):
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed += chars.take(ends - back, mode="clip") * (sizes >= back)
    return (mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)


@lru_cache(1 << 16)
def _pattern_hash(pattern: str) -> int:
    """Hash of a pattern; its remainder by SLOTS is the slot of the pattern's last word."""
    word = _chars(pattern.rsplit(" ", 1)[-1])
    return _hash(pattern) // SLOTS * SLOTS + int(_slots(word, np.array([0]), np.array([len(word)]))[0])


def _after_marked(folded: str, marked: np.ndarray) -> list[int]:
    """Starts of the tokens whose pattern ends in a marked word, all found at once."""
    chars = _chars(folded)
    space = np.ones(len(chars) + 2, bool)
    space[1:-1] = SPACES[chars if chars.itemsize == 1 else np.minimum(chars, len(SPACES) - 1)]
    edges = np.flatnonzero(space[1:] != space[:-1])
    firsts, ends = edges[::2], edges[1::2]
    # Most tokens are preceded by a whole word, and some by the = or : that they follow.
    starts, begins, ends = firsts[1:], firsts[:-1], ends[:-1]
    if "=" in folded or ":" in folded:
        sign = (chars == ord("=")) | (chars == ord(":"))
        inner = np.flatnonzero(sign[:-1] & ~sign[1:] & ~space[2:-1]) + 1
        whole = ~sign[starts]
        starts, begins, ends = (
            np.concatenate((of_words[whole], of_inner))
            for of_words, of_inner in ((starts, inner), (begins, firsts[np.searchsorted(firsts, inner, "right") - 1]), (ends, inner)))
    near = starts - begins <= CONTEXT_CHARS
    if not near.all():
        near = ends > starts - CONTEXT_CHARS
        starts, begins, ends = starts[near], np.maximum(begins, starts - CONTEXT_CHARS)[near], ends[near]
    return np.sort(starts[marked[_slots(chars, begins, ends)] > 0]).tolist()


def _after_marked_each(folded: list[str], marked: np.ndarray) -> Iterator[list[int]]:
    """The same for several texts; they are set so far apart that no pattern reaches from one into the next."""
    starts = np.array(_after_marked((" " * CONTEXT_CHARS).join(folded), marked), np.int64)
    firsts = [*accumulate((len(text) + CONTEXT_CHARS for text in folded), initial=0)]
    cuts = np.searchsorted(starts, firsts).tolist()
    return ((starts[a:b] - first).tolist() for first, a, b in zip(firsts, cuts, cuts[1:]))


def _blocks(texts: Iterable[str]) -> Iterator[list[str]]:
    """Consecutive texts with about BLOCK_CHARS characters together."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _starts(text: str) -> Iterator[int]:
    """Tokens start after white space, a quote, = or :."""
    return (m.start() for m in _PIECE.finditer(text))


def _tokens(text: str, starts: Iterable[int]) -> Iterator[tuple[int, int]]:
    """Start and end of the tokens at these starts: they end before white space and closing punctuation."""
    run_end = end = 0
    for start in starts:
        if start >= run_end:
            run = _UNSPACED.match(text, start)
            run_end = run.end()
            end = start + len(run[0].rstrip(".,;:!?)\"'"))
        if start < end:
            yield start, end


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, spans, seeds) for every row: spans of fixed formats, and the pattern and instance of each."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    seed = pa.struct([("pattern", pa.int64()), ("instance", pa.int64()), ("kind", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_spans, all_seeds = [], []
            for value in batch.column(1):
                value = value.as_py() or ""
                spans = fixed_formats(value)
                folded = _folded(value) if spans else ""
                all_spans.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
                patterns = [(_pattern(folded, start), value[start:end], kind) for kind, start, end in spans]
                all_seeds.append([{"pattern": _pattern_hash(p), "instance": _hash(i), "kind": kind} for p, i, kind in patterns if p])
            yield pa.record_batch([batch.column(0), pa.array(all_spans, pa.list_(span)), pa.array(all_seeds, pa.list_(seed))], [key, "spans", "seeds"])

    schema = (f"`{key}` {docs.schema[key].dataType.simpleString()}, spans array<struct<kind:string,start:bigint,end:bigint>>, "
              "seeds array<struct<pattern:bigint,instance:bigint,kind:string>>")
    return docs.select(key, text).mapInArrow(run, schema)


def mentions(docs: DataFrame, wanted: DataFrame, by: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, pattern, instance, start, end) of all tokens outside fixed formats whose
    pattern or instance, as ``by`` says, is in that column of wanted."""
    wanted = wanted.select(by).distinct()

    def slots(of: Column) -> bytes:
        out = np.zeros(SLOTS, np.uint8)
        out[wanted.select((of % SLOTS).alias("slot")).distinct().toPandas()["slot"].to_numpy(np.int64)] = 1
        return out.tobytes()

    # Patterns are looked for by their last word first, then by their upper bits.
    by_pattern = by == "pattern"
    tables = [slots(F.col(by)), slots(F.floor(F.col(by) / SLOTS)) if by_pattern else b""]
    shared = docs.sparkSession.sparkContext.broadcast(tables)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked, marked_upper = shared.value
        for batch in batches:
            rows, out, row = [], [], -1
            for block in _blocks(value.as_py() or "" for value in batch.column(1)):
                all_folded = [_folded(value) for value in block]
                all_starts = _after_marked_each(all_folded, np.frombuffer(marked, np.uint8)) if by_pattern else map(_starts, block)
                for value, folded, starts in zip(block, all_folded, all_starts):
                    row, taken, i = row + 1, None, 0
                    if by_pattern:
                        starts = [x for x in starts if marked_upper[_hash(_pattern(folded, x)) // SLOTS % SLOTS]]
                    for start, end in _tokens(value, starts):
                        if not by_pattern and not marked[_hash(value[start:end]) % SLOTS]:
                            continue
                        if taken is None:
                            taken = sorted((s, e) for _, s, e in fixed_formats(value))
                        while i < len(taken) and taken[i][1] <= start:
                            i += 1
                        pattern = _pattern(folded, start)
                        if pattern and not (i < len(taken) and taken[i][0] < end):
                            rows.append(row)
                            out.append((_pattern_hash(pattern), _hash(value[start:end]), start, end))
            columns = np.array(out, np.int64).reshape(-1, 4).T
            yield pa.record_batch([batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns)], [key, "pattern", "instance", "start", "end"])

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, pattern bigint, instance bigint, start bigint, end bigint"
    return docs.select(key, text).mapInArrow(run, schema).join(wanted, by, "left_semi")


def reliable_patterns(docs: DataFrame, seeds: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(pattern, kind, score) of the patterns to trust, given the seeds (pattern, instance, kind)."""
    seeds = keep(seeds.distinct(), "patterns")
    trusted = seeds.select("instance", "kind", F.lit(1.0).alias("score")).distinct()
    scores, places, edges, looked = trusted, seeds.select("pattern", "instance"), None, 0
    for turn in range(TURNS):
        # Scores are 1 at most, so fewer trusted instances can't make a pattern reliable.
        able = places.distinct().groupBy("pattern").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= RELIABLE * LEAST_INSTANCES)
        able = keep(able.select("pattern"), "patterns")
        n_able = able.count()
        if edges is None or n_able > looked:
            after = mentions(docs, able, "pattern", key, text).select("pattern", "instance", F.lit(False).alias("seed")) if n_able else None
            edges = seeds.select("pattern", "instance", F.lit(True).alias("seed")).join(able, "pattern", "left_semi")
            edges = edges.unionAll(after) if after else edges
            edges = keep(edges.groupBy("pattern", "instance").agg(F.max("seed").alias("seed")), "patterns")
            sizes = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_INSTANCES)
            looked = n_able
        sums = edges.join(scores, "instance").groupBy("pattern", "kind").agg(F.sum("score").alias("total"))
        patterns = sums.join(sizes, "pattern").select("pattern", "kind", (F.col("total") / F.col("n")).alias("score"))
        patterns = keep(patterns.where(F.col("score") >= RELIABLE), "patterns")
        if turn == TURNS - 1 or patterns.isEmpty():
            break
        more = edges.where("NOT seed").select("pattern", "instance").join(patterns, "pattern").groupBy("instance", "kind").agg(F.max("score").alias("score"))
        more = keep(more, "patterns")
        if more.isEmpty():
            break
        scores = trusted.unionAll(more)
        places = seeds.select("pattern", "instance").unionAll(mentions(docs, more, "instance", key, text).select("pattern", "instance"))
    return patterns


def identify(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, spans, more) for every row: spans of fixed formats, and of tokens that
    reliable patterns mark, whose kinds are called context-email and so on."""
    found = keep(scan(docs, key, text), "mentions")
    none = F.filter("spans", lambda _: F.lit(False))
    patterns = reliable_patterns(docs, found.select(F.explode("seeds").alias("s")).select("s.*"), key, text)
    if patterns.isEmpty():
        return found.select(key, "spans", none.alias("more"))
    marked = mentions(docs, patterns, "pattern", key, text).join(patterns, "pattern")
    # Tokens that end together lie within each other: the best pattern's is taken, or else the shortest.
    best = marked.groupBy(key, "end").agg(F.max(F.struct("score", "start", "kind")).alias("b")).select(key, "b.kind", "b.start", "end")
    nth = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).alias("nth")
    by_kind = F.array_sort(F.collect_list(F.struct(nth, "start", "end", F.concat(F.lit("context-"), "kind").alias("kind"))))
    more = best.groupBy(key).agg(F.transform(by_kind, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("more"))
    return found.select(key, "spans").join(more, key, "left").select(key, "spans", F.coalesce("more", none).alias("more"))


def _is(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def identifiers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal identifiers of every document."""

    def joined(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("spans", _is(k))).cast("long").alias(f"n_{k}") for k in KINDS]
    found = identify(read(spark, data_dir, "documents"))
    return found.select("doc_id", *counts, F.sha2(joined("spans").cast("binary"), 256).alias("base_sha256"),
                        joined(F.concat("spans", "more")).alias("spans"))
