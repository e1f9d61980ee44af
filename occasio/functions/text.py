"""Text normalisation and tokenisation as native column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from occasio.functions.measures import WHITESPACE, strip_ws

# A Unicode word character: any letter, any number, or underscore, in any script.
WORD_CHAR = r"\p{L}\p{N}_"
# A token: a maximal run of two or more word characters.
TOKEN_PATTERN = f"[{WORD_CHAR}]{{2,}}"

# English stop words (the common NLTK English list), the default for tokenising.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you you're you've you'll you'd your yours yourself "
    "yourselves he him his himself she she's her hers herself it it's its itself they them their "
    "theirs themselves what which who whom this that that'll these those am is are was were be "
    "been being have has had having do does did doing a an the and but if or because as until "
    "while of at by for with about against between into through during before after above below "
    "to from up down in out on off over under again further then once here there when where why "
    "how all any both each few more most other some such no nor not only own same so than too "
    "very s t can will just don don't should should've now d ll m o re ve y ain aren aren't couldn "
    "couldn't didn didn't doesn doesn't hadn hadn't hasn hasn't haven haven't isn isn't ma mightn "
    "mightn't mustn mustn't needn needn't shan shan't shouldn shouldn't wasn wasn't weren weren't "
    "won won't wouldn wouldn't"
).split()

# Words that more than a fifth of the rental reviews use, whatever the occasion;
# added to the English list when counting review phrases.
REVIEW_STOP_WORDS = (
    "wore friend sizing compliments got expect looked days would rent waist honestly material "
    "really seemed sleek felt shower ran skirt"
).split()


def clean_review_text(text: Column) -> Column:
    """Lower-case; delete characters that are neither word characters nor white space; delete digits.

    NULL gives ''.
    """
    lowered = F.lower(text)
    no_punct = F.regexp_replace(lowered, f"[^{WORD_CHAR}{WHITESPACE}]", "")
    return F.coalesce(F.regexp_replace(no_punct, r"\p{Nd}", ""), F.lit(""))


def tokens(text: Column, stop_words: Iterable[str] = ()) -> Column:
    """Tokens of two or more word characters, in order, minus ``stop_words``."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)
    stop = sorted(set(stop_words))
    if not stop:
        return found
    return F.filter(found, lambda t: ~t.isin(*stop))


def ngrams(toks: Column, n: int) -> Column:
    """Adjacent ``n``-grams of a token array joined by one space; empty when too short.

    Built from positional slices zipped together, so the token expression is
    never evaluated inside a lambda (which would re-run it per element).
    """
    size = F.size(toks)
    grams = toks
    for k in range(2, n + 1):
        length = size - (k - 1)
        grams = F.zip_with(F.slice(grams, 1, length), F.slice(toks, k, length),
                           lambda a, b: F.concat(a, F.lit(" "), b))
    return F.when(size >= n, grams).otherwise(F.array().cast("array<string>"))


def ngram_range(toks: Column, sizes: Sequence[int]) -> Column:
    """All n-grams for the given sizes, concatenated."""
    parts = [toks if n == 1 else ngrams(toks, n) for n in sizes]
    return parts[0] if len(parts) == 1 else F.concat(*parts)


# Catalog fields joined, in this order, into one descriptive text per article.
ITEM_TEXT_FIELDS = (
    "detail_desc", "prod_name", "product_type_name", "product_group_name",
    "graphical_appearance_name", "colour_group_name", "perceived_colour_value_name",
    "perceived_colour_master_name", "department_name", "index_name", "index_group_name",
    "section_name", "garment_group_name",
)


def item_text(fields: Sequence[Column]) -> Column:
    """Trimmed non-blank fields joined by one space, lower-cased; '' when all are blank."""
    return F.lower(F.concat_ws(" ", *[F.nullif(strip_ws(c), F.lit("")) for c in fields]))


def style_text(prod_name: Column, detail_desc: Column) -> Column:
    """``name + ' ' + description`` with defaults for NULL parts, trimmed."""
    return strip_ws(F.concat(F.coalesce(prod_name, F.lit("no name")), F.lit(" "),
                             F.coalesce(detail_desc, F.lit("no description"))))
