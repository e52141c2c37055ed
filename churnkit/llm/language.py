"""Language identification in two steps: the family first, then the language within it.

Texts are described by how often each hashed three-letter sequence occurs.
Linear support vector machines separate each language family from the others;
within a family, one machine for each pair of languages votes. Both are
trained on a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Families of ISO 639-1 languages; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "semitic": "am ar he mt",
}
UNKNOWN = "und"
FEATURES = 8192
#: Labelled rows per language that the machines learn from.
SAMPLE_PER_LANGUAGE = 400
#: Rows of all languages together; with many languages each has fewer.
SAMPLE_ROWS = 4000


def family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members.split()), language)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def features(text: str | None) -> np.ndarray | None:
    """Square roots of the shares of hashed three-character sequences around letters; None without a letter."""
    counts = np.zeros(FEATURES)
    text = text or ""
    for start in range(0, len(text), 1 << 20):  # whole text, in blocks of bounded memory
        block = f" {text[start : start + (1 << 20)].lower()} "
        codes = np.frombuffer(block.encode("utf-32-le", "replace"), dtype="<u4")
        letter = _letters()[codes]
        codes = np.where(letter, codes, 32).astype(np.uint64)
        mixed = (codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1] * np.uint64(0x85EBCA77) + codes[2:] * np.uint64(0xC2B2AE3D)) * np.uint64(0x27D4EB2F165667C5)
        counts += np.bincount((mixed[letter[1:-1]] >> np.uint64(51)).astype(np.int64), minlength=FEATURES)
    total = counts.sum()
    return np.sqrt(counts / total) if total else None


def train_machine(x: np.ndarray, positive: np.ndarray, used: np.ndarray | None = None, rounds: int = 300, cost: float = 10.0) -> np.ndarray:
    """Weights and bias of a linear support vector machine with squared hinge loss, by accelerated gradient steps.

    ``used`` marks the rows to learn from. The rows are never copied or widened.
    """
    used = np.ones(len(x), dtype=bool) if used is None else used
    y = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max((positive & used).sum(), 1), 0.5 / max((~positive & used).sum(), 1)) * used * cost
    step = 1.0 / (1.0 + 4.0 * cost)
    w = ahead = np.zeros(x.shape[1] + 1)
    for i in range(rounds):
        short = np.maximum(0.0, 1.0 - y * (x @ ahead[:-1].astype(x.dtype) + ahead[-1]))
        pull = share * y * short
        new = ahead - step * (ahead - 2.0 * np.append(pull.astype(x.dtype) @ x, pull.sum()))
        ahead, w = new + (i / (i + 3)) * (new - w), new
    return w


@dataclass
class LanguageModel:
    families: list[str]
    members: dict[str, list[str]]
    by_family: np.ndarray  # a machine for each family
    by_pair: dict[tuple[str, str], np.ndarray]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1; the score falls with the narrowest margin of the decisions."""
        x = features(text)
        if x is None or not self.families:
            return UNKNOWN, 0.0
        x = np.append(x, 1.0)
        margins = self.by_family @ x
        order = np.argsort(-margins, kind="stable")
        least = float(margins[order[0]] - margins[order[1]]) / 2 if len(order) > 1 else 1.0
        languages = self.members[self.families[order[0]]]
        votes = dict.fromkeys(languages, 0.0)
        won: dict[tuple[str, str], float] = {}
        for a, b in combinations(languages, 2):
            margin = float(self.by_pair[a, b] @ x)
            won[a, b], won[b, a] = margin, -margin
            votes[a if margin >= 0 else b] += 1 + 1e-6 * abs(margin)
        best = max(languages, key=lambda name: votes[name])
        least = min([least, *(won[best, other] for other in languages if other != best)])
        return best, float(1 / (1 + np.exp(-4 * least)))


def _members(languages: Iterable[str]) -> dict[str, list[str]]:
    """The languages of each family, all in order."""
    members: dict[str, list[str]] = {}
    for language in sorted(set(languages)):
        members.setdefault(family(language), []).append(language)
    return members


def _pairs(members: dict[str, list[str]]) -> list[tuple[str, str]]:
    return [pair for group in members.values() for pair in combinations(group, 2)]


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the languages of the sample and the machines of all families, then of all pairs."""
    sample = pa.Table.from_batches(batches, pa.schema({"lang": pa.string(), "x": pa.binary()}))
    languages = np.array(sample["lang"].to_pylist(), dtype=object)
    x = np.empty((sample.num_rows, FEATURES), dtype=np.float32)
    for i, row in enumerate(sample["x"]):
        x[i] = np.frombuffer(row.as_buffer(), dtype=np.float16)
    del sample
    members = _members(languages)
    owner = np.array([family(name) for name in languages], dtype=object)
    machines = [train_machine(x, owner == name) for name in sorted(members)]
    machines += [train_machine(x, languages == a, (languages == a) | (languages == b)) for a, b in _pairs(members)]
    found = [pa.array([sorted(set(languages))], pa.list_(pa.string())), pa.array([[m.tobytes() for m in machines]], pa.list_(pa.binary()))]
    yield pa.RecordBatch.from_arrays(found, names=["languages", "machines"])


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from up to ``per_language`` rows of each ``lang``, and about ``rows`` in all, picked by a hash of ``doc_id``.

    Rows without text or label don't count. An executor learns from the
    sample; only the machines come back.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    count = usable.agg(F.count_distinct("lang")).first()[0]
    per_language = max(1, min(per_language, rows // max(count, 1)))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = usable.select("doc_id", "lang").withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_language)
    chosen = usable.join(F.broadcast(picked.select("doc_id").distinct()), "doc_id", "left_semi").select("lang", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang, x.astype(np.float16).tobytes()) for lang, text in zip(*(c.to_pylist() for c in batch.columns)) if (x := features(text)) is not None]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.binary()))], names=["lang", "x"])

    sample = chosen.mapInArrow(describe, "lang string, x binary").repartition(1).sortWithinPartitions("lang", "x")
    learned = sample.mapInArrow(_learn, "languages array<string>, machines array<binary>").first()
    languages, machines = learned or ([], [])
    members = _members(languages)
    families, weights = sorted(members), [np.frombuffer(m) for m in machines]
    by_family = np.array(weights[: len(families)]).reshape(len(families), FEATURES + 1)
    return LanguageModel(families, members, by_family, dict(zip(_pairs(members), weights[len(families) :])))


def identify(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, from the whole text alone.

    A text that is null or has no letter, and any text if nothing was learned,
    is ``und`` with score 0. Columns of these names are replaced. Every text is
    looked at once, also if rows are then filtered by their language.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], names=["lang", "score"]
        )

    kept = [c for c in documents.columns if c not in ("lang_pred", "score")]
    # Spark would copy a deterministic function into a later filter, and so predict twice, in twice as many workers.
    found = documents.withColumn("_found", predict.asNondeterministic()(F.col(text)))
    return found.select(*kept, F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for a fifth of the ids, which the model never learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_held_out(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """Learn from four fifths of the labelled documents and predict all, so the rest measures the accuracy."""
    model = train(documents.where(~held_out()), per_language)
    return identify(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
