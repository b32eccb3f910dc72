"""Language identification using a recurrent network that classifies every byte of a text.

Each text is split into windows for a bidirectional GRU, and the probabilities are averaged over all
positions. Windowing allows thousands of sequences to be processed in batches and limits memory use
on long texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.llm.gru import PAD_ID, ByteGru
from stocktide.llm.support.sampling import bounded_sample
from stocktide.llm.support.workers import to_buffer, apply_arrow_udf

UNDETERMINED = "und"
WINDOW_BYTES = 128

_INFERENCE_BATCH_SIZE = 256
_TRAINING_BATCH_SIZE = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Each language uses up to `docs_per_language` excerpts of `excerpt_chars`.

    The defaults suit a handful of languages; increase `units` and `steps` for more.
    """

    docs_per_language: int = 2000
    excerpt_chars: int = 1000
    units: int = 16
    steps: int = 200
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each of its classes."""

    languages: tuple[str, ...]
    network: ByteGru

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes (0 if it is empty)."""
        data, offsets = to_buffer(texts)
        lengths = np.diff(offsets)
        window_counts = -(-lengths // WINDOW_BYTES)
        text_idx = np.repeat(np.arange(len(window_counts)), window_counts)
        window_idx = (
            np.arange(len(text_idx))
            - (np.cumsum(window_counts) - window_counts)[text_idx]
        )
        starts = offsets[text_idx] + WINDOW_BYTES * window_idx
        ends = offsets[text_idx + 1]
        totals = np.zeros((len(window_counts), len(self.languages)))
        for batch_start in range(0, len(text_idx), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            probs = self.network.label_positions(
                _build_padded_windows(data, starts[batch], ends[batch])
            )
            np.add.at(totals, text_idx[batch], probs.sum(axis=0).T)
        return np.minimum(totals / np.maximum(lengths, 1)[:, None], 1)


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train the network on a bounded sample of `text` for each `lang`.

    Rows with no language or no letters are skipped, and duplicates count once. Training is
    deterministic regardless of row order. With no usable rows, the model has no languages.
    """
    text, size = F.col("text"), config.excerpt_chars
    start = (
        F.pmod(F.xxhash64(text), F.greatest(F.length(text) - size + 1, F.lit(1))) + 1
    )
    excerpts_df = docs.filter(F.col("lang").isNotNull() & _has_letter(text)).select(
        "lang",
        F.substring(text, start.cast("int"), size).cast("binary").alias("excerpt"),
    )
    sample = bounded_sample(
        excerpts_df, config.docs_per_language, per=F.col("lang")
    ).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("excerpt", "ascending")])
    languages, class_counts = np.unique(sample["lang"].to_numpy(), return_counts=True)

    rng = np.random.default_rng(config.seed)
    network = ByteGru.untrained(config.units, len(languages), rng)
    if len(languages) > 1:
        network.fit(
            _batches(sample["excerpt"].combine_chunks(), class_counts, rng),
            config.steps,
        )
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's `doc_id`, predicted language `lang_pred` and probability `score`.

    Text that is null or has no letters gets `und` with score 0, as does all text if the model has
    no languages. Long text is not truncated. Ties go to the language that sorts first. Every row is
    returned and classified on its text alone, so IDs, duplicates and other columns have no effect.
    Empty input produces empty output.
    """
    labels = pa.array([UNDETERMINED, *model.languages])

    def predict_batch(texts: pa.Array) -> pa.Array:
        probs = np.zeros((len(texts), len(labels)))
        if model.languages:
            probs[:, 1:] = model.probabilities(texts)
        fields = [labels.take(probs.argmax(axis=1)), probs.max(axis=1).round(6)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    text = F.when(_has_letter(F.col("text")), F.col("text"))
    prediction = apply_arrow_udf(
        predict_batch, "struct<lang_pred: string, score: double>", text
    )
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def _batches(
    excerpts: pa.Array, class_counts: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows and their labels. `excerpts` must be sorted by class.

    Classes are sampled in proportion to the square root of their size. This upsamples rare
    languages without letting a few mislabeled documents compete with their true language.
    """
    data, offsets = to_buffer(excerpts)
    class_offsets = np.cumsum(class_counts) - class_counts
    class_probs = np.sqrt(class_counts) / np.sqrt(class_counts).sum()
    while True:
        labels = rng.choice(len(class_counts), _TRAINING_BATCH_SIZE, p=class_probs)
        excerpt_idx = class_offsets[labels] + rng.integers(class_counts[labels])
        starts = offsets[excerpt_idx]
        ends = offsets[excerpt_idx + 1]
        window_starts = rng.integers(
            starts, np.maximum(ends - WINDOW_BYTES, starts), endpoint=True
        )
        yield _build_padded_windows(data, window_starts, ends), labels


def _build_padded_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    indices = starts[:, None] + np.arange(WINDOW_BYTES)
    return np.where(
        indices < ends[:, None], data.take(indices, mode="clip"), np.int16(PAD_ID)
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")
