"""Catalog labelling, the dress master and the random draws built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occasio.functions.text import ENGLISH_STOP_WORDS
from occasio.operators import catalog, sampling
from occasio.operators.views import one_per_review
from occasio.plans.common import ensure_nonempty, rental, stage_table
from occasio.plans.sql import fill
from occasio.plans.standardize import ITEM_TEXT, ORDERED_ARTICLES, PAD_CODE, articles
from occasio.sources.tables import read_table

SEED = 42


def seeds(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "label_seeds")


def labelled_catalog(spark: SparkSession, base_dir: str, stop_words=ENGLISH_STOP_WORDS) -> tuple[DataFrame, DataFrame]:
    """TF-IDF labels per raw product code and the corpus weights, both lazy."""
    items = catalog.catalog_documents(articles(spark, base_dir))
    seed_df = seeds(spark, base_dir)
    weights = catalog.tfidf(catalog.label_documents(items, seed_df), stop_words)
    return catalog.label_items(items, seed_df, weights, 3), weights


def tfidf_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF weights of the seed texts and every product text used for labelling."""
    items = catalog.catalog_documents(articles(spark, base_dir))
    return catalog.tfidf(catalog.label_documents(items, seeds(spark, base_dir)), ENGLISH_STOP_WORDS)


def write_labels(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the per-product label table and the label presence counts; return both."""
    written = stage_table(spark, base_dir, "item_labels", lambda: labelled_catalog(spark, base_dir)[0])
    counts = stage_table(spark, base_dir, "label_counts",
                         lambda: catalog.label_presence(written, seeds(spark, base_dir)))
    return written, counts


def label_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three occasion labels per catalog product; writes labels and label counts."""
    written, _ = write_labels(spark, base_dir)
    return written.drop(catalog.LOAD_ORDER)


def label_presence_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products carrying each occasion label anywhere in their top three."""
    _, counts = write_labels(spark, base_dir)
    return counts.orderBy("rent_for")


def item_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """The written dress master: dresses with a positive label score; fails when empty."""
    arts = articles(spark, base_dir)
    if arts.where(F.col("product_type_name") == "Dress").limit(1).count() == 0:
        raise ValueError("the catalog holds no dress")
    labels, _ = write_labels(spark, base_dir)
    master = stage_table(spark, base_dir, "item_master", lambda: catalog.build_item_master(arts, labels))
    return ensure_nonempty(master, "no labelled dress remains in the catalog")


def build_item_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dress master list with occasion labels, products with a positive label score only."""
    return item_master(spark, base_dir)


def sample_catalog_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly 60% of the dress master, drawn without replacement."""
    master = item_master(spark, base_dir)
    return sampling.sample_exact(master.select("product_code"), "product_code", 0.6, SEED, "test-catalog")


def assign_random_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rental review with a dress drawn uniformly from the master."""
    master = item_master(spark, base_dir)
    rows = one_per_review(rental(spark, base_dir)).select("review_id")
    return sampling.assign_items(rows, master, "review_id", SEED, "train-item")


def assign_occasion_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every drawn row's occasion, uniform among its product's positive top-3 labels."""
    master = item_master(spark, base_dir)
    rows = one_per_review(rental(spark, base_dir)).select("review_id")
    drawn = sampling.assign_items(rows, master, "review_id", SEED, "train-item",
                                  keep=("product_code", "prod_name", *catalog.LABEL_COLUMNS))
    return sampling.assign_label(drawn, "review_id", SEED).select("review_id", "product_code", "rented_for")


def _sql_list(words) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in sorted(set(words))) + "]"


CATALOG_DOCS = fill("""
items AS (SELECT article_id, product_code, {text} AS _desc_all, load_order
          FROM a WHERE product_code IS NOT NULL QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY load_order) = 1),
docs AS (SELECT 'seed:' || label AS doc_id, seed_text AS text FROM label_seeds
         UNION ALL SELECT 'item:' || product_code, _desc_all FROM items),
tok AS (SELECT doc_id, list_filter(regexp_extract_all(lower(coalesce(text, '')), '[\\p{L}\\p{N}_]{2,}'), lambda t: NOT list_contains({stop}, t)) AS toks FROM docs),
terms AS (SELECT doc_id, unnest(toks) AS term FROM tok
          UNION ALL SELECT doc_id, unnest(list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1])) FROM tok),
tf AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY 1, 2),
n AS (SELECT count(*)::DOUBLE AS n FROM docs),
dfs AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
idf AS (SELECT term, ln((1 + n.n) / (1 + df)) + 1 AS idf FROM dfs, n WHERE df <= 0.98 * n.n),
raw AS (SELECT doc_id, term, tf * idf AS w FROM tf JOIN idf USING (term)),
w AS (SELECT doc_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS weight FROM raw)""",
                    text=ITEM_TEXT, stop=_sql_list(ENGLISH_STOP_WORDS))

TFIDF_WEIGHTS_SQL = f"""
WITH {ORDERED_ARTICLES}, {CATALOG_DOCS}
SELECT doc_id, term, weight FROM w WHERE weight > 0
"""

LABELS = """
seedw AS (SELECT substr(doc_id, 6) AS label, term, weight FROM w WHERE doc_id LIKE 'seed:%'),
itemw AS (SELECT substr(doc_id, 6) AS product_code, term, weight FROM w WHERE doc_id LIKE 'item:%'),
dots AS (SELECT i.product_code, s.label, sum(i.weight * s.weight) AS score FROM itemw i JOIN seedw s USING (term) GROUP BY 1, 2),
pairs AS (SELECT it.article_id, it.product_code, it._desc_all, it.load_order, ls.label, ls.position, coalesce(d.score, 0.0) AS score
          FROM items it CROSS JOIN label_seeds ls LEFT JOIN dots d ON d.product_code = it.product_code AND d.label = ls.label),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY round(score, 9) DESC, position) AS r FROM pairs),
labels AS (
  SELECT article_id, product_code, _desc_all, min(load_order) AS load_order,
         max(label) FILTER (WHERE r = 1) AS rf11_top1, max(score) FILTER (WHERE r = 1) AS rf11_s1,
         max(label) FILTER (WHERE r = 2) AS rf11_top2, max(score) FILTER (WHERE r = 2) AS rf11_s2,
         max(label) FILTER (WHERE r = 3) AS rf11_top3, max(score) FILTER (WHERE r = 3) AS rf11_s3
  FROM ranked GROUP BY article_id, product_code, _desc_all
)"""

LABEL_CATALOG_SQL = f"""
WITH {ORDERED_ARTICLES}, {CATALOG_DOCS}, {LABELS}
SELECT article_id, product_code, _desc_all, rf11_top1, rf11_s1, rf11_top2, rf11_s2, rf11_top3, rf11_s3 FROM labels
"""

LABEL_PRESENCE_COUNTS_SQL = f"""
WITH {ORDERED_ARTICLES}, {CATALOG_DOCS}, {LABELS},
present AS (SELECT DISTINCT product_code, unnest([rf11_top1, rf11_top2, rf11_top3]) AS rent_for FROM labels)
SELECT ls.label AS rent_for, count(p.product_code)::BIGINT AS item_count_top3_presence
FROM label_seeds ls LEFT JOIN present p ON p.rent_for = ls.label GROUP BY ls.label ORDER BY ls.label
"""

BUILD_ITEM_MASTER_SQL = f"""
WITH {ORDERED_ARTICLES}, {CATALOG_DOCS}, {LABELS},
d AS (SELECT {fill(PAD_CODE, c='product_code')} AS product_code, prod_name FROM a WHERE product_type_name = 'Dress'
      QUALIFY row_number() OVER (PARTITION BY {fill(PAD_CODE, c='product_code')} ORDER BY load_order) = 1),
l AS (SELECT {fill(PAD_CODE, c='product_code')} AS product_code, rf11_top1, rf11_s1, rf11_top2, rf11_s2, rf11_top3, rf11_s3 FROM labels
      QUALIFY row_number() OVER (PARTITION BY {fill(PAD_CODE, c='product_code')} ORDER BY load_order) = 1)
SELECT d.product_code, d.prod_name, rf11_top1, rf11_s1, rf11_top2, rf11_s2, rf11_top3, rf11_s3
FROM d JOIN l USING (product_code)
WHERE coalesce(rf11_s1, 0) + coalesce(rf11_s2, 0) + coalesce(rf11_s3, 0) > 0
"""
