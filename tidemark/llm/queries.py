"""Queries that run each corpus operator on a full `documents`, `embeddings` or `pages` table.

Vocabularies are read from `$TOKENIZER_DIR`. Queries that write output use scratch storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    posexplode,
    sha2,
    size,
    struct,
    transform,
    try_sum,
    when,
)

from tidemark.llm import (
    language_id,
    lexical_search,
    neighbours,
    packing,
    secret_scan,
    sharding,
    token_store,
    whitening,
)
from tidemark.llm.embedding_duplicates import embedding_components
from tidemark.llm.near_duplicates import near_duplicate_components
from tidemark.llm.sentence_pieces import encode_and_verify
from tidemark.llm.style_tree import extract_main_text
from tidemark.llm.tokenizing import vocabulary_path
from tidemark.sources.scratch import materialize, new_scratch_path

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the `documents` table without repartitioning."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def sentence_piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    pieces = encode_and_verify(spark, "text", vocabulary_path(SENTENCEPIECE_MODEL))
    encoded = read_documents(spark, sf_dir).select("doc_id", pieces.alias("pieces"))
    return encoded.selectExpr(
        "doc_id", "pieces.*", "bigint(size(pieces.ids)) as n_pieces"
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a hash of its pattern spans, and all spans."""
    docs = read_documents(spark, sf_dir)
    spans = secret_scan.find_secret_spans("text", secret_scan.fit_thresholds(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans_col: Column) -> Column:
        formatted = transform(
            spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    return docs.select("doc_id", spans.alias("found")).select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERNS),
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("found")).alias("spans"),
        count_spans(secret_scan.RANDOM_KIND),
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1,024 tokens and return each piece's position."""
    docs = read_documents(spark, sf_dir)
    sequences = packing.pack_sequences(docs, vocabulary_path(BYTE_TOKENIZER), end_id=0)
    return packing.unpack_pieces(sequences).drop("ids")


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    queries = embeddings.filter("vec_id % 20 = 0")
    return neighbours.search(neighbours.build_index(embeddings), queries, k=20)


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to 64 shards and read them back with their `shard` name."""
    docs = read_documents(spark, sf_dir)
    sharded = sharding.assign_shards(docs, sharding.make_shard_names(64))
    return sharding.write_shards(sharded, new_scratch_path(spark, "shards"))


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a compressed token store and read back each document's offset, length and checksum."""
    docs = read_documents(spark, sf_dir)
    store_path = new_scratch_path(spark, "tokens")
    token_store.write_token_store(
        docs, store_path, vocabulary_path(WORD_TOKENIZER), end_id=1
    )
    stored = token_store.read_token_store(spark, store_path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.8 on four-word shingles."""
    return near_duplicate_components(read_documents(spark, sf_dir), words=4).drop(
        "n_rows"
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label at a cosine similarity of 0.98."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return embedding_components(embeddings, label_col="label")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training.

    The split is based on a hash of `doc_id`. Documents with a null id are never held out.
    """
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, sf_dir).withColumn("held_out", held_out)
    model = language_id.train_language_model(docs.filter("not held_out"))
    predictions = docs.withColumn("guess", language_id.identify_language("text", model))
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.lang as lang_pred", "guess.score"
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantize embeddings to steps of 1/64 and whiten them onto the first 32 components.

    Returns one row per embedding and component. `deviation` is the exact squared distance from the
    mean times the squared row count `n`, or null on 64-bit overflow. Vectors with an element too
    large to quantize to 64 bits are dropped.
    """
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    in_range = "greatest(array_max(embedding), -array_min(embedding)) < 1e17"
    points = embeddings.filter(
        whitening.is_finite_vector("embedding") & expr(in_range)
    ).selectExpr(
        "vec_id",
        "transform(embedding, c -> try_add(floor(64 * double(c)), 1000000)) as x",
    )
    points = materialize(points, "grid-points")
    models = whitening.fit_whitening(points, 32, "x")
    whitened_df = points.withColumn("white", whitening.whitened(spark, "x", models))

    elements = points.select(size("x").alias("length"), posexplode("x"))
    totals = elements.groupBy("length", "pos").agg(try_sum("col")).collect()
    sums = {(length, pos): total for length, pos, total in totals}
    fit_stats = lit(None).cast(
        "struct<n: long, sums: array<long>, shares: array<double>>"
    )
    for length, model in models.items():
        model_stats = struct(
            lit(model.count).cast("long").alias("n"),
            lit([sums[length, d] for d in range(length)])
            .cast("array<long>")
            .alias("sums"),
            lit(model.variances / model.total_variance).alias("shares"),
        )
        fit_stats = when(size("x") == length, model_stats).otherwise(fit_stats)
    deviation_sql = """aggregate(
        zip_with(x, fit.sums, (entry, total) -> try_subtract(try_multiply(fit.n, entry), total)),
        0L, (total, gap) -> try_add(total, try_multiply(gap, gap)))"""
    with_stats = whitened_df.withColumn("fit", fit_stats).withColumn(
        "deviation", expr(deviation_sql)
    )
    return with_stats.select(
        "*", posexplode("white").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        "fit.n",
        "deviation",
        "whitened",
        col("fit.shares")[col("place")].alias("explained"),
        lit(whitening.identity_error(whitened_df, "white")).alias("identity_error"),
    )


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    index = lexical_search.build_index(
        read_documents(spark, sf_dir), k1_tenths=12, b_percent=25
    )
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    matches = lexical_search.search(index, items, 20, id_col="item_id")
    return matches.withColumnRenamed("query_id", "item_id")


_TERMS_SQL = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""

BENCHMARK_MATCHES_SQL = f"""
with counted as materialized (
    select number, doc_id, term, count(*) as tf
    from (
        select number, doc_id, {_TERMS_SQL} as term
        from (select row_number() over () as number, * from documents)
    ) group by all
), lengths as (select number, sum(tf) as length from counted group by all),
totals as (select count(*) as texts, sum(length) as terms from lengths),
weights as (
    select term, floor(
        1000 * ln((2 * (select texts from totals) + 2) / (2 * count(*) + 1))
    )::bigint as weight
    from counted group by term
), factors as (
    select number, 75 + 25 * length * (select texts from totals) // (select terms from totals) as m
    from lengths
), scores as (
    select item_id, number, doc_id,
        sum(weight * (1000000000 * tf // (1000 * tf + 12 * m)))::bigint as score
    from (select item_id, {_TERMS_SQL} as term from (select distinct item_id, text from benchmark))
    join weights using (term) join counted using (term) join factors using (number)
    group by all
)
select item_id, row_number() over (partition by item_id order by score desc, doc_id)::int as rank,
    doc_id, score
from scores where score > 0 qualify rank <= 20"""


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each web page's main text, removing site boilerplate such as menus and ads."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
