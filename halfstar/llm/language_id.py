"""Language identification using a byte-level convolutional network trained on labeled documents."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    desc,
    from_json,
    greatest,
    lit,
    octet_length,
    pmod,
    struct,
    try_element_at,
    xxhash64,
)

from halfstar.llm.byte_network import ByteNetwork, NetworkSettings, train
from halfstar.llm.corpus import update_doc_columns
from halfstar.llm.tasks import map_binary, encode_utf8

UNDETERMINED = "und"

_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A classifier over `languages`. `network` is None if there was no training data."""

    languages: Sequence[str]
    network: ByteNetwork | None

    @classmethod
    def fit(
        cls,
        labeled_docs: DataFrame,
        texts_per_language: int = 1000,
        excerpt_bytes: int = 512,
        max_languages: int = 256,
        settings: NetworkSettings = NetworkSettings(),
    ) -> "LanguageModel":
        """Train on rows with a non-null `lang` and at least one letter in `text`.

        Training uses a bounded sample of the `max_languages` languages with the most distinct
        texts. Each contributes about `texts_per_language` texts, and never more on average. Each
        text contributes an excerpt of `excerpt_bytes` at an arbitrary offset. Texts and offsets are
        chosen by text hash, so the sample is independent of duplicates, row order and partitioning.
        Only sampled excerpts are shuffled. The defaults collect at most 131 MB to the driver.
        """
        text_hash = xxhash64(lit(settings.seed), "text")
        valid_docs = labeled_docs.where(
            col("lang").isNotNull() & col("text").rlike(_LETTER)
        )
        counts = valid_docs.groupBy("lang").agg(
            approx_count_distinct(text_hash).alias("n_texts")
        )
        n_texts = dict(counts.orderBy(desc("n_texts"), "lang").take(max_languages))

        # Estimate each text's rank by hash within its language.
        count_map = from_json(lit(json.dumps(n_texts)), "map<string, bigint>")
        approx_rank = (text_hash / 2.0**64 + 0.5) * try_element_at(
            count_map, col("lang")
        )
        max_start = greatest(octet_length("text") - excerpt_bytes, lit(0))
        start = pmod(text_hash, max_start + 1).cast("int")
        excerpt = encode_utf8("text").substr(start + 1, lit(excerpt_bytes))
        sample = (
            valid_docs.select(
                "lang", approx_rank.alias("place"), excerpt.alias("excerpt")
            )
            .where(col("place") < texts_per_language)
            .distinct()
            .orderBy("place", "lang")
            .limit(texts_per_language * len(n_texts))
            .toArrow()
        )
        if not len(sample):
            return cls((), None)
        sample = sample.sort_by([("lang", "ascending"), ("place", "ascending")])
        labels = sample["lang"].combine_chunks().dictionary_encode()
        network = train(
            sample["excerpt"].to_pylist(), labels.indices.to_pylist(), settings
        )
        return cls(labels.dictionary.to_pylist(), network)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and `score`, the prediction's mean probability over all text windows.

        Only `text` is read. Null texts and texts without letters get `und` with score 0, as do all
        texts if the model is untrained. Ties are broken alphabetically by language. All rows are
        preserved, including duplicates. Other columns pass through unless they share a name with
        an added column. Empty input produces empty output.
        """
        languages, network = self.languages, self.network

        def predict_batch(texts: list[bytes]) -> list[tuple[str, float]]:
            if network is None:
                return [(UNDETERMINED, 0.0)] * len(texts)
            strings = pa.array(texts, pa.binary()).view(pa.string())
            letter_mask = pc.match_substring_regex(strings, _LETTER).to_pylist()
            probs = network.classify(texts).clip(0, 1)
            return [
                (languages[lang_index], score) if has_letter else (UNDETERMINED, 0.0)
                for has_letter, lang_index, score in zip(
                    letter_mask, probs.argmax(1), probs.max(1)
                )
            ]

        prediction = map_binary(
            predict_batch, encode_utf8("text"), "lang string, score double"
        )
        scored = docs.select(struct("*").alias("doc"), prediction.alias("verdict"))
        return update_doc_columns(
            scored, lang_pred=col("verdict.lang"), score=col("verdict.score")
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the original rows classified as a known language with score >= `min_score`.

        An untrained model only filters out texts that contain no letters.
        """
        if self.network is None:
            return docs.where(col("text").rlike(_LETTER))
        predictions = self.predict(docs.select("text", struct("*").alias("original")))
        is_identified = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        return predictions.where(is_identified).select("original.*")
