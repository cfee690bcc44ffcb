"""Secrets in texts: three fixed patterns, and random-looking strings found by character models.

Two first-order Markov models give the chance of each character after the one before it, one
learnt from labelled secrets and one from ordinary words and identifiers. A long string is
reported when the log-likelihood ratio says that the secret model explains it far better.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tickforge.sources.files import read_table

# The fixed kinds in the order that breaks ties, then the kind found by the models.
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
KINDS = ("assign", "access", "hex", "random")

ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-"
CODES = np.full(128, -1)
CODES[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))

# Mean log-likelihood ratio per step (nats) from which a string counts as a secret.
LEAST_RATIO = 0.75
SAMPLE_DOCUMENTS = 50_000


def _codes(value: str) -> np.ndarray:
    """Character numbers; a string in capitals only is read in small letters."""
    value = value if any(c.islower() for c in value) else value.lower()
    return CODES[np.frombuffer(value.encode("ascii"), dtype=np.uint8)]


@dataclass(frozen=True)
class SecretModel:
    """``ratio[a, b]``: log-likelihood ratio of character b after a."""

    ratio: np.ndarray

    def score(self, value: str) -> float:
        codes = _codes(value)
        return float(self.ratio[codes[:-1], codes[1:]].mean())


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind number, end`` of the fixed patterns' matches that are long enough."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return sorted(spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def _strings(text: str, known: list[tuple[int, int, int]]) -> list[re.Match]:
    """Long strings with a letter (a bare number is no key) that touch no known span."""
    found, nth, reach = [], 0, 0
    for m in RANDOM.finditer(text):
        while nth < len(known) and known[nth][0] < m.end():
            reach, nth = max(reach, known[nth][2]), nth + 1
        if reach <= m.start() and re.search("[A-Za-z]", m[0]):
            found.append(m)
    return found


def identifiers(text: str) -> list[str]:
    """Names as programs write them, made of a text's own words: three words of every 24, in turn in
    camel case, snake case, as a path, and as a dated slug."""
    words = re.findall("[A-Za-z]{3,12}", text)
    names = []
    for i in range(0, len(words) - 2, 24):
        three, style = [w.lower() for w in words[i:i + 3]], i // 24 % 4
        date = f"20{i % 31:02}-{i % 12 + 1:02}-{i % 28 + 1:02}"
        names.append(three[0] + "".join(w.capitalize() for w in three[1:]) if style == 0 else
                     ("_", "/", "-")[style - 1].join([date, *three] if style == 3 else three))
    return names


def labelled_samples(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``value, secret`` from about ``documents`` texts chosen by hash: strings that a fixed
    pattern marks as secrets; the long words elsewhere and identifiers made of the text's words."""
    share = min(1.0, documents / max(docs.count(), 1))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("secret sample")), F.lit(1_000_000)) < int(share * 1_000_000 + 1))

    def label(column: pa.Array) -> pa.Array:
        out = []
        for text in column.to_pylist():
            known = fixed_spans(text or "")
            rows = [{"value": s, "secret": True} for start, _, end in known
                    for s in [re.split("[^A-Za-z0-9+/_=-]", text[start:end].strip("\"'"))[-1]] if len(s) >= 16]
            ordinary = [m[0] for m in _strings(text or "", known)] + identifiers(text or "")
            out.append(rows + [{"value": value, "secret": False} for value in ordinary])
        return pa.array(out, pa.list_(pa.struct([("value", pa.string()), ("secret", pa.bool_())])))

    found = F.arrow_udf(label, "array<struct<value: string, secret: boolean>>")
    return chosen.select(F.explode(found(F.col("text"))).alias("sample")).select("sample.*")


def fit_models(samples: DataFrame) -> SecretModel:
    """Learn both models from ``value, secret``. Only counts of character pairs reach the
    driver, at most one per pair of the alphabet and label."""
    value = F.when(F.col("value").rlike("[a-z]"), F.col("value")).otherwise(F.lower("value"))
    places = samples.select("secret", value.alias("value")) \
        .select("secret", "value", F.explode(F.sequence(F.lit(1), F.length("value") - 1)).alias("at"))
    pairs = places.groupBy("secret", F.expr("substring(value, at, 2)").alias("pair")).count().collect()
    counts = np.zeros((2, len(ALPHABET), len(ALPHABET)))
    for secret, pair, n in pairs:
        if len(pair) == 2 and pair.isascii() and (CODES[[ord(c) for c in pair]] >= 0).all():
            counts[int(secret)][tuple(CODES[[ord(c) for c in pair]])] = n
    size = len(ALPHABET)
    # Pairs that were never seen fall back on how common the second character is on its own.
    single = counts.sum(axis=1, keepdims=True)
    single = (single + 0.5) / (single.sum(axis=2, keepdims=True) + 0.5 * size)
    ordinary, secret = (counts + 5 * single) / (counts.sum(axis=2, keepdims=True) + 5)
    # Secrets of other alphabets than the samples' are as likely: half the weight is uniform.
    return SecretModel(np.log(0.5 * secret + 0.5 / size) - np.log(ordinary))


def secret_spans(text: Column, model: SecretModel) -> Column:
    """All spans of a text as an array of ``kind, start, end`` in code points, by start and kind."""
    def scan(column: pa.Array) -> pa.Array:
        out = []
        for value in column.to_pylist():
            known = fixed_spans(value or "")
            more = [(m.start(), 3, m.end()) for m in _strings(value or "", known) if model.score(m[0]) >= LEAST_RATIO]
            out.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(known + more)])
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
    return F.arrow_udf(scan, "array<struct<kind: string, start: long, end: long>>")(text)


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """``doc_id, secrets``, one row per document; null and empty texts have no spans, repeated
    rows are scanned alike, an empty table gives none, the time for a long text grows with its length, and only ``doc_id`` and ``text`` are read."""
    return docs.select("doc_id", secret_spans(F.col("text"), model).alias("secrets"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the fixed kinds, their digest, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = find_secrets(docs, fit_models(labelled_samples(docs)))
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    fixed = F.filter("secrets", lambda s: s.kind != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(fixed), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
