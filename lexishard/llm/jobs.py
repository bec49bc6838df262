"""Jobs that run each corpus operator on its full table, returning one result row per input row.

Jobs take ``(spark, data_dir)``. Large results such as ids and deduplicated text are reported as
digests; call the operators directly for the full values. Where a job can be expressed in SQL, an
adjacent ``..._SQL`` constant holds the equivalent DuckDB query, and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexishard.cluster import new_temp_path
from lexishard.llm import neighbours, sentence_pieces, tables
from lexishard.llm.decontamination import find_contamination
from lexishard.llm.html_extraction import extract_main_text
from lexishard.llm.jaccard import jaccard_components
from lexishard.llm.licences import scan_licences
from lexishard.llm.line_dedup import remove_repeated_lines
from lexishard.llm.quality import classify_quality
from lexishard.llm.substring_dedup import remove_repeated_substrings
from lexishard.llm.token_output import read_token_documents, write_token_dataset

END_OF_DOCUMENT_ID = 2
QUERY_ID_STEP = 20


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted documents, and a keep flag."""
    documents = tables.read(spark, data_dir, "documents")
    return classify_quality(documents, tables.load_trusted_ids(spark, data_dir)).drop(
        "key"
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_components(tables.read(spark, data_dir, "documents")).drop("key")


def deduplicate_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line windows from the corpus, keeping the first occurrence."""
    documents = tables.read(spark, data_dir, "documents")
    return remove_repeated_lines(documents).select("doc_id", "deduplicated.*")


REPEATED_LINES_SQL = """
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> ''),
lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line FROM split
),
trimmed AS (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS core FROM lines),
windows AS (
    SELECT doc_id, line_no, [core, lead(core, 1) OVER d, lead(core, 2) OVER d] AS content
    FROM trimmed WINDOW d AS (PARTITION BY doc_id ORDER BY line_no)
),
later AS (
    SELECT doc_id, line_no FROM windows WHERE content[3] IS NOT NULL AND content <> ['', '', '']
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, line_no) > 1
),
covered AS (
    SELECT DISTINCT doc_id, line_no + step AS line_no, true AS gone FROM later, range(3) s(step)
),
rebuilt AS (
    SELECT doc_id, count(*) AS n_lines, count(gone) AS n_removed,
        string_agg(line, chr(10) ORDER BY line_no) FILTER (gone IS NULL) AS kept
    FROM lines LEFT JOIN covered USING (doc_id, line_no) GROUP BY doc_id
)
SELECT doc_id, CASE WHEN text IS NOT NULL THEN coalesce(kept, '') END AS text,
    coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(tables.read(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "extracted.text",
        F.length("extracted.text").cast("bigint").alias("n_chars"),
        "extracted.path",
        "extracted.by_consensus",
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model = sentence_pieces.SentencePieceModel(
        tables.resolve_tokenizer_path(tables.SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    documents = tables.read(spark, data_dir, "documents")
    return sentence_pieces.round_trip(documents, model).select(
        "doc_id",
        F.size("pieces.token_ids").cast("bigint").alias("n_tokens"),
        _array_digest(F.col("pieces.token_ids")).alias("ids_sha256"),
        F.sha2("pieces.decoded", 256).alias("decoded_sha256"),
    )


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document and their most restrictive category."""
    return scan_licences(tables.read(spark, data_dir, "documents")).select(
        "doc_id", "licensing.*"
    )


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each with an id divisible by 20."""
    vectors = tables.read(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return neighbours.search(neighbours.build_index(vectors), queries)


def deduplicate_corpus_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that also occur elsewhere, and summarise each document."""
    return remove_repeated_substrings(tables.read(spark, data_dir, "documents")).select(
        "doc_id",
        "deduplicated.n_bytes",
        "deduplicated.n_removed",
        F.size("deduplicated.spans").cast("bigint").alias("n_spans"),
        F.sha2("deduplicated.kept", 256).alias("kept_sha256"),
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and count the items it matches."""
    documents = tables.read(spark, data_dir, "documents")
    return find_contamination(
        documents, tables.read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size("contamination.item_ids").cast("bigint").alias("n_items"),
        _array_digest(F.col("contamination.item_ids")).alias("items_sha256"),
        "contamination.contaminated",
    )


CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
),
split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
items AS (
    SELECT item_id, words, least(len(words), 13) AS width
    FROM split WHERE doc_id IS NULL AND len(words) > 0
),
sized AS (
    SELECT NULL AS doc_id, item_id, words, width FROM items
    UNION ALL SELECT doc_id, NULL, words, width
    FROM split, (SELECT DISTINCT width FROM items) WHERE doc_id IS NOT NULL
),
windows AS (
    SELECT doc_id, item_id, width, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, item_id, width ORDER BY place
        ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    ) AS content
    FROM (
        SELECT doc_id, item_id, width, len(words) AS n,
            generate_subscripts(words, 1) AS place, unnest(words) AS word
        FROM sized
    )
    QUALIFY place + width - 1 <= n
),
hits AS (
    SELECT d.doc_id, i.item_id, unnest(range(d.place, d.place + d.width)) AS place
    FROM windows d JOIN windows i USING (content) WHERE d.doc_id IS NOT NULL AND i.doc_id IS NULL
),
found AS (
    SELECT doc_id, count(DISTINCT place) AS hit, list_sort(list(DISTINCT item_id)) AS ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN found USING (doc_id) WHERE doc_id IS NOT NULL
"""


def build_token_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token sequences, and read back each document's offset and checksum."""
    dataset_dir = output_dir or new_temp_path(spark, "tokens")
    tokenizer_path = tables.resolve_tokenizer_path(
        tables.WORD_TOKENIZER_FILE, tokenizer_dir
    )
    documents = tables.read(spark, data_dir, "documents")
    write_token_dataset(documents, dataset_dir, tokenizer_path, END_OF_DOCUMENT_ID)
    return read_token_documents(spark, dataset_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32")
    )


def _array_digest(values: Column) -> Column:
    return F.sha2(F.array_join(values.cast("array<string>"), ","), 256)
