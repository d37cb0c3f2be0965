"""Language identification with a byte-level convolutional network."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.functions.draws import uniform
from offermill.llm.byte_network import ByteNetwork, NetworkSettings
from offermill.llm.texts import with_text_columns
from offermill.operators.joins import fits_broadcast, lookup_join
from offermill.sources.workspace import checkpoint_to_parquet

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier: the trained network and its language labels in class order."""

    languages: list[str]
    network: ByteNetwork | None

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_training_rows: int = 8_000,
        excerpt_chars: int = 1_000,
        settings: NetworkSettings = NetworkSettings(),
    ) -> "LanguageIdentifier":
        """Train on ``text`` and ``lang``, ignoring rows with no label or no letters.

        The network is fitted on at most ``max_training_rows`` rows, split evenly across languages,
        using ``excerpt_chars`` characters from a random offset in each. Sampling is deterministic
        given the texts and the seed, and the sample is deduplicated.
        """
        sample = _sample_training_data(
            labelled, max_training_rows, excerpt_chars, settings.seed
        )
        if not sample.num_rows:
            return cls([], None)
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        excerpts = sample["excerpt"].combine_chunks().cast(pa.string())
        return cls(languages.tolist(), ByteNetwork.train(excerpts, labels, settings))

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, its mean probability over all windows of ``text``.

        Null texts and texts without letters get ``und`` and 0, as do all texts if the training
        sample was empty. Ties go to the first language. All rows are preserved, and existing
        ``lang_pred`` and ``score`` columns are overwritten.
        """
        predict = partial(_predict, self.languages, self.network)
        return with_text_columns(
            documents, "text", predict, "lang_pred string, score double"
        )

    def keep_identified(
        self,
        documents: DataFrame,
        languages: list[str] | None = None,
        min_score: float = 0.5,
    ) -> DataFrame:
        """Filter to rows predicted as one of ``languages`` with a score of at least ``min_score``.

        Rows are returned unchanged. The defaults accept any known language, and drop texts without
        letters or without a dominant language.
        """
        allowed_languages = self.languages if languages is None else languages
        predictions = self.identify(
            documents.select("text", F.struct("*").alias("document"))
        )
        is_accepted = F.col("lang_pred").isin(allowed_languages) & (
            F.col("score") >= min_score
        )
        return predictions.filter(is_accepted).select("document.*")


def _predict(
    languages: list[str], network: ByteNetwork | None, texts: pa.StringArray
) -> tuple[list[str], np.ndarray]:
    if network is None:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    probabilities = network.class_shares(texts)
    predictions = [
        languages[class_idx] if is_text else UNDETERMINED
        for class_idx, is_text in zip(probabilities.argmax(axis=1), has_letter)
    ]
    return predictions, probabilities.max(axis=1).clip(max=1) * has_letter


def _sample_training_data(
    labelled: DataFrame, max_rows: int, excerpt_chars: int, seed: int
) -> pa.Table:
    examples = labelled.select("lang", "text").filter(F.col("lang").isNotNull())
    lang_counts = checkpoint_to_parquet(examples.groupBy("lang").count())
    rows_per_lang = max_rows / max(lang_counts.count(), 1)
    max_offset = F.greatest(F.length("text") - excerpt_chars, F.lit(0))
    start = 1 + F.pmod(F.xxhash64("draw"), max_offset + 1).cast("int")
    return (
        lookup_join(examples, lang_counts, ["lang"], fits_broadcast(lang_counts))
        .withColumn("draw", uniform(F.col("text"), seed, "language sample"))
        .filter(
            (F.col("draw") * F.col("count") < rows_per_lang)
            & F.col("text").rlike(r"\p{L}")
        )
        .select(
            "draw", "lang", F.substring("text", start, excerpt_chars).alias("excerpt")
        )
        .distinct()
        .orderBy("draw", "lang")
        .limit(max_rows)
        .toArrow()
    )
