"""Jobs that each apply one operator to a full table in a data directory.

They output digests instead of texts and token ids, so results are cheap to store and compare.
Tokenizer files are read from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, regexp_replace, sha2, trim

from halfstar.llm.byte_bpe import ByteBpe
from halfstar.llm.corpus import read_table
from halfstar.llm.language_id import LanguageModel
from halfstar.llm.licenses import build_license_catalog, scan_licenses
from halfstar.llm.line_dedup import drop_common_lines
from halfstar.llm.packing import split_into_chunks, pack_chunks
from halfstar.llm.quality import QualityModel
from halfstar.llm.simhash import find_near_duplicate_groups
from halfstar.llm.substring_dedup import drop_repeated_passages
from halfstar.llm.token_files import read_token_files, write_token_files
from halfstar.llm.tokenizing import count_ids, get_tokenizer_path, with_token_ids
from halfstar.llm.top_k import top_k_by_inner_product, quantize
from halfstar.sources.scratch import new_folder

BYTE_BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
QUERY_ID_STRIDE = 100


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents and summarize each cleaned document."""
    cleaned = drop_common_lines(
        _read_texts(spark, data_dir), min_documents=10, min_length=1
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text", "kept_sha256")
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of both results."""
    tokenizer = ByteBpe(spark, get_tokenizer_path(BYTE_BPE_RANKS_FILE, tokenizer_dir))
    result = _read_texts(spark, data_dir).select(
        "doc_id", tokenizer.round_trip("text").alias("coded")
    )
    return result.select(
        "doc_id",
        count_ids("coded.ids").alias("n_tokens"),
        _sha256("coded.ids", "ids_sha256"),
        _sha256("coded.decoded", "decoded_sha256"),
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write and read back token files, returning each document's offset, length and checksum."""
    token_dir = output_dir or new_folder(spark, "tokens")
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    write_token_files(
        _read_texts(spark, data_dir), token_dir, tokenizer_path, EOS_TOKEN_ID
    )
    return read_token_files(spark, token_dir).select(
        "doc_id",
        "start",
        count_ids("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = LanguageModel.fit(read_table(spark, data_dir, "documents").where(~held_out))
    predictions = model.predict(_read_texts(spark, data_dir))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and filter results, trusting documents labelled good and non-toxic."""
    docs = _read_texts(spark, data_dir)
    trusted = read_table(spark, data_dir, "labels").where("quality = 1 AND toxic = 0")
    scored = QualityModel.fit(docs, trusted).judge(docs)
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for each vector whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 1024).alias("vector"))
    return top_k_by_inner_product(
        vectors.where(col("vec_id") % QUERY_ID_STRIDE == 0), vectors, k=10
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word passages that occur more than once and summarize each cleaned document."""
    cleaned = drop_repeated_passages(_read_texts(spark, data_dir), window=35)
    # The pattern skips single spaces, by far the most common separator, to avoid no-op replacements.
    normalized = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized, "kept_sha256")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the text or notice of well-known licenses in each document."""
    return scan_licenses(_read_texts(spark, data_dir), build_license_catalog(spark))


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document chunk a position in a training sequence of at most 4,096 tokens."""
    return plan_sequences(_read_texts(spark, data_dir), tokenizer_dir)


def plan_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the chunks of `docs` into sequences, replacing their token ids with checksums."""
    chunks = tokenize_and_chunk(docs, tokenizer_dir)
    checksum = crc32("ids").alias("ids_crc32")
    return pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def tokenize_and_chunk(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize each document, append the EOS token and split into chunks that fit a sequence."""
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    return split_into_chunks(
        with_token_ids(docs.select("doc_id", "text"), tokenizer_path, EOS_TOKEN_ID)
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _sha256(value: Column | str, name: str) -> Column:
    return sha2(value, 256).alias(name)
