"""Shared SQL fragments: each job's definition restated in DuckDB SQL.

The queries run over views named after the input tables.  They restate each
job's definition declaratively and serve as independent checks of the
DataFrame jobs.
"""

from occasio.functions.measures import WHITESPACE

# One row per review id, with the product and the stand-in context key.
REVIEW_VIEW = """
v AS (
  SELECT *, item_id AS product_code,
         lower(trim(body_type)) || '_' || lower(trim(rented_for)) AS context,
         CASE WHEN fit = 'fit' THEN 1 WHEN fit IN ('small', 'large') THEN -1 ELSE 0 END AS fit_score
  FROM rental_reviews
  QUALIFY row_number() OVER (PARTITION BY review_id) = 1
),
tr AS (SELECT * FROM v WHERE review_date < TIMESTAMP '2017-01-01 00:00:00'),
te AS (SELECT * FROM v WHERE NOT coalesce(review_date < TIMESTAMP '2017-01-01 00:00:00', false))
"""


def bayes_sql(source: str) -> str:
    """Smoothed cell scores over the rows of ``source`` (a CTE name)."""
    return f"""
rated_{source} AS (SELECT * FROM {source} WHERE rating IS NOT NULL AND context IS NOT NULL AND product_code IS NOT NULL),
g_{source} AS (SELECT avg(rating) AS m, avg(fit_score) AS f FROM rated_{source}),
cells_{source} AS (
  SELECT context, product_code, count(DISTINCT user_id) AS n_users, avg(rating) AS r, avg(fit_score) AS fs
  FROM rated_{source} GROUP BY context, product_code
),
scores_{source} AS (
  SELECT context, product_code,
         (5 * g.m + n_users * r) / (5 + n_users) AS cf_rating_score,
         (5 * g.f + n_users * fs) / (5 + n_users) AS cf_fit_score,
         n_users::BIGINT AS n_users
  FROM cells_{source}, g_{source} g
)"""


def trim_ws(x: str) -> str:
    """DuckDB: strip leading and trailing white space (the same class as the Spark jobs)."""
    return "regexp_replace(" + x + ", '^[" + WHITESPACE + "]+|[" + WHITESPACE + "]+$', '', 'g')"


# Parts of a free-text height: split on a quote when present, else on 'ft',
# after removing every double quote and every 'in'.
_CLEAN_HEIGHT = "replace(replace({h}, '\"', ''), 'in', '')"
HEIGHT_PARTS = ("(CASE WHEN strpos(" + _CLEAN_HEIGHT + ", '''') > 0 THEN string_split(" + _CLEAN_HEIGHT
                + ", '''') ELSE string_split(" + _CLEAN_HEIGHT + ", 'ft') END)")

# Centimetres from the parts: digits for feet, empty or digits for inches.
HEIGHT_CM = (
    "(CASE WHEN len({p}) = 2 AND regexp_full_match(" + trim_ws("{p}[1]") + ", '[0-9]+') "
    "AND regexp_full_match(" + trim_ws("{p}[2]") + ", '[0-9]*') "
    "THEN (12 * " + trim_ws("{p}[1]") + "::DOUBLE + coalesce(nullif(" + trim_ws("{p}[2]")
    + ", '')::DOUBLE, 0)) * 2.54 END)"
)


def fill(template: str, **values: str) -> str:
    """Substitute ``{name}`` placeholders (templates contain other braces, so no str.format)."""
    for key, value in values.items():
        template = template.replace("{" + key + "}", value)
    return template
