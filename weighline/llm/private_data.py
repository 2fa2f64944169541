"""Find personal data: by form, and by the company that such data keeps.

Email addresses, IP addresses, payment card numbers and phone numbers of known
form are the seeds. The words around them become patterns. Patterns and the
values they surround form a graph, which Spark scores in turns: a pattern is as
good as the share of its values that are known to be of one kind, and a value is
known once good patterns agree on it. The patterns that remain then mark
identifiers that no form describes, such as a phone number without its ``+``.
A pattern needs many different known values before it counts, so plain words
that happen to precede a number mark nothing.

Offsets are code points, ends exclusive. Odd rows: null and empty texts have no
spans; repeated rows get the same spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighline.llm.tables import keep, read

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
#: Different known values that a pattern needs, and their least share among all its values.
LEAST_VALUES = 10
LEAST_SHARE = 0.9
#: Digits of the longest phone number; groups beyond that start another number.
MOST_DIGITS = 15

SPANS = (
    "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_found long"
)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_CANDIDATE = re.compile(r"[^ \x09-\x0D]*[0-9@][^ \x09-\x0D]*")
_WORD = re.compile(r"[^ ]+")
_NEXT = re.compile(r"\S+")
#: Groups of digits with a space, bracket, dot or hyphen between them, from the start of a word on.
_GROUPS = re.compile(r"""(?<![^ \x09-\x0D"'`,;:!?()\[\]{}<>])\(?[0-9]++(?:(?:\)[ .-]?|[ .-]\(?)[0-9]++)++""")
_EDGE = "\"'`.,;:!?()[]{}<>"

#: Columns that join texts with what patterns find in them.
_KEY, _FOUND = "_text_key", "_found_spans"

Span = tuple[int, int, int]  # start, kind's place in KINDS, end


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at) if start < at else None
        if host:
            done = host.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def known_forms(text: str) -> list[Span]:
    """Spans of the four known forms, in order of start and kind."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0]) if m.end() - m.start() >= 12 else ""
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _short(text: str) -> str:
    """The text, or a digest that stands for a very long one."""
    return text if len(text) <= 200 else hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def _two_before(text: str, end: int) -> list[str]:
    """The last two words before ``end``, however long they are."""
    reach = 60
    while True:
        words = text[max(0, end - reach) : end].rstrip(_EDGE + " ").lower().split()
        if len(words) > 2 or reach >= end:  # the first word found may be cut off
            return words[-2:]
        reach *= 4


def _patterns(text: str, start: int, end: int) -> list[str]:
    """The two words before a value, and the words on both sides of it."""
    before, after = _two_before(text, start), _NEXT.search(text, end)
    found = [_short(" ".join(before) + " _")] if len(before) == 2 else []
    return [*found, _short(f"{before[-1]} _ {after[0].lower()}")] if before and after else found


def _free(ranges: Iterable[tuple[int, int]], spans: list[Span]) -> Iterator[tuple[int, int]]:
    """The ranges that overlap no span; both are in order."""
    i = 0
    for start, end in ranges:
        while i < len(spans) and spans[i][2] <= start:
            i += 1
        # Of the spans that end beyond the start, this one begins first.
        if end > start and (i == len(spans) or spans[i][0] >= end):
            yield start, end


def _words(text: str) -> Iterator[tuple[int, int]]:
    """Words with a digit or an @, without the punctuation around them."""
    for m in _CANDIDATE.finditer(text):
        word = m[0]
        yield m.start() + len(word) - len(word.lstrip(_EDGE)), m.end() - (len(word) - len(word.rstrip(_EDGE)))


def _grouped(text: str) -> Iterator[tuple[int, int]]:
    """Numbers written as several words, such as ``(212) 555-1234``."""
    for m in _GROUPS.finditer(text):
        words = [(m.start() + w.start(), m.start() + w.end()) for w in _WORD.finditer(m[0])]
        if m.end() < len(text) and not text[m.end()].isspace() and text[m.end()] not in _EDGE:
            words.pop()  # it goes on with other characters
        while words:
            digits, n = 0, 0
            while n < len(words) and (digits := digits + sum(c in "0123456789" for c in text[slice(*words[n])])) <= MOST_DIGITS:
                n += 1
            start, end = words[0][0], words[max(n, 1) - 1][1]
            if n > 1:
                yield start + (text[start] == "(" and ")" not in text[start:end]), end
            words = words[max(n, 1) :]


def _unknown(text: str, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """Grouped numbers, and other words with a digit or an @, that overlap no span."""
    grouped = list(_free(_grouped(text), spans))
    yield from grouped
    yield from _free(_words(text), sorted([*spans, *((start, 0, end) for start, end in grouped)]) if grouped else spans)


def _fits(value: str, kind: int) -> bool:
    """A value with too little in it to identify anyone is left alone."""
    return "@" in value if kind == 0 else sum(c in "0123456789" for c in value) >= 5


def _with_marks(batch: pa.RecordBatch) -> Iterator[tuple[int, str]]:
    """Place and text of the rows that have a digit or an @ at all."""
    texts = pc.fill_null(batch.column("text"), "")
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, "[0-9@]"))
    yield from zip(rows.to_pylist(), texts.take(rows).to_pylist(), strict=True)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for _, text in _with_marks(batch):
            spans = known_forms(text)
            for start, kind, end in [*spans, *((s, -1, e) for s, e in _unknown(text, spans))]:
                value = _short(text[start:end])
                rows += [(pattern, value, kind) for pattern in _patterns(text, start, end)]
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        types = (pa.string(), pa.string(), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["pattern", "value", "kind"])


def learn_patterns(documents: DataFrame, rounds: int = ROUNDS, least_values: int = LEAST_VALUES) -> DataFrame:
    """Patterns whose values are nearly all of one kind, with that kind (pattern, kind_found)."""
    found = documents.select("text").mapInArrow(_occurrences, "pattern string, value string, kind int")
    edges = keep(found.groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "pattern_values")
    before = None
    for _ in range(rounds):
        shares = [F.sum((F.col("kind") == k).cast("int")).alias(kind) for k, kind in enumerate(KINDS)]
        scored = edges.groupBy("pattern").agg(F.count("*").alias("values"), *shares).withColumn("known", F.greatest(*KINDS))
        good = scored.where(f"known >= {least_values} and known >= {LEAST_SHARE} * values").withColumn(
            "kind_found", F.expr(f"array_position(array({', '.join(KINDS)}), known)").cast("int") - 1
        )
        best = keep(good.select("pattern", "kind_found"), "patterns")
        now = best.agg(F.count("*"), F.sum(F.xxhash64("pattern", "kind_found").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        # A value is of a kind once good patterns of that kind alone surround it somewhere.
        newly = (
            edges.where("kind = -1").join(best, "pattern").groupBy("value")
            .agg(F.min("kind_found").alias("low"), F.max("kind_found").alias("high")).where("low = high").select("value", "low")
        )
        edges = keep(
            edges.join(newly, "value", "left").select("pattern", "value", F.expr("if(kind = -1, coalesce(low, -1), kind)").alias("kind")),
            "pattern_values",
        )
    return best


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Patterns of the values of no known form, with the kinds that each value fits as bits."""
    names = ["text_key", "start", "end", "fits", "pattern"]
    types = (pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.string())
    for batch in batches:
        rows = []
        for _, text in _with_marks(batch):
            key = hashlib.sha256(text.encode()).hexdigest()
            for start, end in _unknown(text, known_forms(text)):
                if fits := sum(_fits(text[start:end], kind) << kind for kind in range(len(KINDS))):
                    rows += [(key, start, end, fits, pattern) for pattern in _patterns(text, start, end)]
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _with_found(documents: DataFrame, patterns: DataFrame) -> DataFrame:
    """The documents with one more column, last: the spans that only patterns find, null if there are none."""
    if patterns.isEmpty():
        return documents.withColumn(_FOUND, F.lit(None).cast("array<struct<start:int,kind:int,end:int>>"))
    candidates = documents.select("text").mapInArrow(_candidates, "text_key string, start int, end int, fits int, pattern string")
    agreed = (
        candidates.join(patterns, "pattern").groupBy("text_key", "start", "end", "fits")
        .agg(F.min("kind_found").alias("kind"), F.max("kind_found").alias("high"))
        .where("kind = high and shiftright(fits, kind) % 2 = 1")
    )
    found = keep(agreed.groupBy("text_key").agg(F.collect_list(F.struct("start", "kind", "end")).alias("found")), "found_spans")
    found = found.toDF(_KEY, _FOUND)
    return documents.withColumn(_KEY, F.sha2("text", 256)).join(found, _KEY, "left").drop(_KEY)


def _found(batch: pa.RecordBatch) -> list[list[Span]]:
    return [[(s["start"], s["kind"], s["end"]) for s in spans or ()] for spans in batch.column(_FOUND).to_pylist()]


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find(documents: DataFrame, patterns: DataFrame) -> DataFrame:
    """Counts and spans of every text (doc_id, text)."""
    nothing = (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "", 0)

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, by_pattern = [nothing] * len(batch), _found(batch)
            for i, text in _with_marks(batch):
                base, found = known_forms(text), by_pattern[i]
                counts = [sum(s[1] == k for s in base) for k in range(len(KINDS))]
                rows[i] = (*counts, hashlib.sha256(_written(base).encode()).hexdigest(), _written(sorted(base + found)), len(found))
            columns = [pa.array(c) for c in zip(*rows, strict=True)]
            if columns:
                names = [part.split()[0] for part in SPANS.split(", ")]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    return _with_found(documents.select(F.col("doc_id").cast("long"), "text"), patterns).mapInArrow(spans, SPANS)


def redact(documents: DataFrame, patterns: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind, as in ``<email>``; other columns stay."""
    schema = documents.schema

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, by_pattern = batch.column("text").to_pylist(), _found(batch)
            for i, text in _with_marks(batch):
                parts, done = [], 0
                for start, kind, end in sorted(known_forms(text) + by_pattern[i]):
                    if start >= done:
                        parts += [text[done:start], f"<{KINDS[kind]}>"]
                    done = max(done, end)
                texts[i] = "".join([*parts, text[done:]])
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type)).select(schema.names)

    return _with_found(documents, patterns).mapInArrow(replace, schema)


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document of the folder."""
    documents = read(spark, folder, "documents")
    return find(documents, learn_patterns(documents))
