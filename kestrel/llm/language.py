"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones. Shifting the vectors by their place and
multiplying them binds three letters into one trigram vector; adding the trigram vectors of a text bundles
it into a profile. Unrelated profiles are nearly orthogonal, so a text's language is the one whose summed
profile has the largest cosine with the text's own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text import read_table

DIMENSIONS = 1024
UNKNOWN = "und"
# About this many labelled documents of each language are learned from; more do not sharpen a profile.
TRAINING_ROWS = 4000
# Letters handled in one matrix product.
GROUP_LETTERS = 200_000
FOLDS = 5


class Profiles:
    """Turns texts into unit vectors; holds the letter vectors met so far."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self.rows = np.full(0x110000, -1, np.int32)
        self.rows[32] = 0
        self.letters = np.stack([self._vector(32)])

    def _vector(self, letter: int) -> np.ndarray:
        return (np.random.default_rng([7, letter]).integers(0, 2, self.dimensions, np.int8) * 2 - 1).astype(np.int8)

    def _symbols(self, text: str) -> np.ndarray:
        """The text in lower case as letter rows, every run of other characters as one space."""
        points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
        unseen = [p for p in np.flatnonzero(np.bincount(points[self.rows[points] < 0])) if p]
        for point in unseen:
            if chr(point).isalpha():
                self.rows[point] = len(self.letters)
                self.letters = np.vstack([self.letters, self._vector(point)])
            else:
                self.rows[point] = 0
        rows = self.rows[points]
        return rows[np.r_[True, (rows[1:] != 0) | (rows[:-1] != 0)]]

    def vectors(self, texts: list[str]) -> np.ndarray:
        """One unit vector per text; zeros for a text without letters."""
        out = np.zeros((len(texts), self.dimensions), np.float32)
        group, size = [], 0
        for i, text in enumerate(texts):
            symbols = self._symbols(text)
            group.append((i, symbols))
            size += len(symbols)
            if size >= GROUP_LETTERS or i == len(texts) - 1:
                self._bundle(group, out)
                group, size = [], 0
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def _bundle(self, group: list[tuple[int, np.ndarray]], out: np.ndarray) -> None:
        codes, owners = [], []
        for i, symbols in group:
            wide = symbols.astype(np.int64)
            grams = (wide[:-2] << 40) | (wide[1:-1] << 20) | wide[2:]
            codes.append(grams)
            owners.append(np.full(len(grams), len(owners)))
        found, column = np.unique(np.concatenate(codes), return_inverse=True)
        if not len(found):
            return
        counts = np.bincount(np.concatenate(owners) * len(found) + column, minlength=len(group) * len(found))
        first, second, third = found >> 40, (found >> 20) & 0xFFFFF, found & 0xFFFFF
        bound = np.roll(self.letters, 2, 1)[first] * np.roll(self.letters, 1, 1)[second] * self.letters[third]
        out[[i for i, _ in group]] = counts.reshape(len(group), -1).astype(np.float32) @ bound.astype(np.float32)


def learn_languages(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> dict[str, list[float]]:
    """A unit profile for each language of ``labelled`` (doc_id, text, lang).

    Rows without text or lang are left out. Of languages with more than ``training_rows`` documents, a
    share of about that many is taken by the hash of doc_id, so memory and time do not depend on the corpus.
    """
    usable = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, training_rows / n)))
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiles = Profiles()
        for batch in batches:
            vectors = profiles.vectors(batch["text"].tolist())
            for lang, rows in batch.reset_index(drop=True).groupby("lang").groups.items():
                yield pd.DataFrame({"lang": [lang], "profile": [vectors[rows].sum(0, np.float64)]})

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = np.sum(np.stack(part["profile"]), axis=0)
        return pd.DataFrame({"lang": part["lang"].iloc[:1], "profile": [np.round(total / max(np.linalg.norm(total), 1e-9), 6)]})

    schema = "lang string, profile array<double>"
    learned = sample.mapInPandas(partial, schema).groupBy("lang").applyInPandas(add, schema)
    return {row["lang"]: row["profile"] for row in learned.collect() if any(row["profile"])}


def identify_languages(docs: DataFrame, languages: dict[str, list[float]]) -> DataFrame:
    """Predict the language of each text of ``docs`` (doc_id, text): doc_id, lang_pred, score.

    ``score`` is the cosine with the nearest language, 0 to 1; equal cosines go to the first name. A text
    that is null or has no letter is ``und`` with score 0, and so is every text if no language is known.
    """
    names = sorted(languages)
    prototypes = np.array([languages[name] for name in names], np.float32).reshape(len(names), -1 if names else 0).T

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiles = Profiles()
        for batch in batches:
            lang, score = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            if names:
                vectors = profiles.vectors(batch["text"].fillna("").tolist())
                cosines = vectors @ prototypes
                lettered = vectors.any(1)
                lang[lettered] = np.array(names, object)[cosines.argmax(1)][lettered]
                score[lettered] = np.clip(cosines.max(1), 0, 1)[lettered]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": lang, "score": score})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(predict, f"doc_id {kind}, lang_pred string, score double")


def held_out():
    """Whether a document is kept from training: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    languages = learn_languages(docs.where(F.col("doc_id").isNotNull() & ~held_out()))
    return identify_languages(docs, languages).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
