"""Per-search-term reports on pages, listings, prices and requests.

Every report first reduces pages to a few numbers per page_id (narrow), then
aggregates; page markup never crosses a shuffle. Search terms compare as
exact strings throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.bloom import bloom_filter, may_hold
from gavel.functions.text import normalize_title, title_tokens
from gavel.operators.features import feature_names
from gavel.operators.lexicon import collect_lexicon, lexicon_words
from gavel.operators.parse import with_fields

# Thousand-separated prices: the digit run after '$</b>' continues with ',' and a digit.
CUT_PRICE_PATTERN = "[$]</b>[0-9]+,[0-9]"

# Request URL of one result page: the term goes in unescaped, as typed.
REQUEST_URL_PREFIX = "https://auctions.example.net/find?q="
REQUEST_URL_SUFFIX = "&completed=1&auction=1&per_page=200&page="


def page_facts(pages: DataFrame) -> DataFrame:
    """One row per page_id with its term, copy count, and parse outcome.

    Columns: search_term, page_id, n_copies, null_html, aligned, n_matches
    (titles of an aligned page), n_cut (thousand-separated prices).
    """
    facts = with_fields(pages).select(
        "search_term",
        "page_id",
        F.col("html").isNull().alias("null_html"),
        "aligned",
        "n_titles",
        F.regexp_count(F.col("html"), F.lit(CUT_PRICE_PATTERN)).alias("n_cut"),
    )
    return facts.groupBy("search_term", "page_id").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.first("null_html").alias("null_html"),
        F.first("aligned").alias("aligned"),
        F.first("n_titles").alias("n_titles"),
        F.first("n_cut").alias("n_cut"),
    )


def page_quality_report(pages: DataFrame) -> DataFrame:
    """Per term: rows, distinct pages, unreadable, misaligned and empty pages, listings."""
    facts = page_facts(pages)
    return facts.groupBy("search_term").agg(
        F.sum("n_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_pages"),
        F.count_if(F.col("null_html")).alias("n_null_html"),
        F.count_if(~F.col("null_html") & ~F.col("aligned")).alias("n_misaligned"),
        F.count_if(F.col("aligned") & (F.col("n_titles") == 0)).alias("n_empty"),
        F.coalesce(F.sum(F.when(F.col("aligned"), F.col("n_titles"))), F.lit(0)).cast("long").alias("n_listings"),
    )


def duplicate_listing_report(listings: DataFrame, clean: DataFrame) -> DataFrame:
    """Per term: parsed listings (fetch copies of a page count once), those kept by cleaning, the difference."""
    raw = listings.select("search_term", "page_id", "pos").distinct()
    raw = raw.groupBy("search_term").agg(F.count(F.lit(1)).alias("n_raw"))
    kept = clean.groupBy("search_term").agg(F.count(F.lit(1)).alias("n_kept"))
    joined = raw.join(kept, "search_term", "left").fillna(0, ["n_kept"])
    return joined.select(
        "search_term", "n_raw", F.col("n_kept").cast("long"), (F.col("n_raw") - F.col("n_kept")).alias("n_removed")
    )


def truncated_price_audit(pages: DataFrame) -> DataFrame:
    """Per term, over aligned pages: listings, prices cut at a separator, and their share."""
    facts = page_facts(pages).where(F.col("aligned"))
    agg = facts.groupBy("search_term").agg(
        F.sum("n_titles").cast("long").alias("n_listings"), F.sum("n_cut").cast("long").alias("n_cut")
    )
    return agg.withColumn(
        "cut_share", F.when(F.col("n_listings") > 0, F.col("n_cut").cast("double") / F.col("n_listings"))
    )


def sale_rate_by_search_term(clean: DataFrame) -> DataFrame:
    """Per term: cleaned listings, how many sold, the share sold and the price range."""
    return (
        clean.groupBy("search_term")
        .agg(
            F.count(F.lit(1)).alias("n_listings"),
            F.count_if("sold_ind").alias("n_sold"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.avg(F.col("price").cast("double")).alias("avg_price"),
        )
        .select(
            "search_term",
            "n_listings",
            "n_sold",
            (F.col("n_sold") / F.col("n_listings")).alias("sold_rate"),
            "min_price",
            "max_price",
            "avg_price",
        )
    )


def term_sale_rates(clean: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per lexicon word: listings whose title contains it, how many sold, the share.

    Only the words present in a title leave the listing, and they are counted
    map-side before the shuffle.
    """
    present = F.filter(lexicon_words(lexicon), lambda term: F.col("ad_title").contains(term))
    hits = clean.select(F.explode(present).alias("term"), "sold_ind")
    rates = hits.groupBy("term").agg(F.count(F.lit(1)).alias("n_listings"), F.count_if("sold_ind").alias("n_sold"))
    words = lexicon.select("term", "term_count")
    joined = words.join(rates, "term", "left").fillna(0, ["n_listings", "n_sold"])
    return joined.select(
        "term",
        "term_count",
        F.col("n_listings").cast("long"),
        F.col("n_sold").cast("long"),
        F.when(F.col("n_listings") > 0, F.col("n_sold") / F.col("n_listings")).alias("sold_rate"),
    )


def term_sale_rates_by_group(clean: DataFrame, lexicon: DataFrame, group: str) -> DataFrame:
    """Per group and word of its lexicon: listings with the word, how many sold, and both sale shares.

    Each listing meets its group's words as one array, so a group with many
    listings costs a row per listing and word found, counted before the shuffle.
    """
    words = lexicon.groupBy(group).agg(F.collect_list("term").alias("words"))
    hits = clean.join(words, group).select(
        group, "sold_ind", F.explode(F.filter("words", lambda w: F.col("ad_title").contains(w))).alias("term")
    )
    rates = hits.groupBy(group, "term").agg(F.count("*").alias("n_listings"), F.count_if("sold_ind").alias("n_sold"))
    sizes = clean.groupBy(group).agg(F.count("*").alias("n"), F.count_if("sold_ind").alias("sold"))
    others = F.col("n") - F.col("n_listings")
    return (
        lexicon.join(rates, [group, "term"])
        .join(sizes, group)
        .select(
            group,
            "term",
            "term_count",
            "n_listings",
            "n_sold",
            (F.col("n_sold") / F.col("n_listings")).alias("sold_rate"),
            F.when(others > 0, (F.col("sold") - F.col("n_sold")) / others).alias("other_rate"),
        )
    )


def top_selling_terms(rates: DataFrame, k: int = 10) -> DataFrame:
    """The k words with the highest sale rate (ties: more listings, then term)."""
    order = [F.desc_nulls_last("sold_rate"), F.desc("n_listings"), F.asc("term")]
    top = rates.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "term", "n_listings", "sold_rate"
    )


def requestable(watch: DataFrame) -> DataFrame:
    return watch.where(F.col("n_pages") >= 1)


def rejected_watch_terms(watch: DataFrame) -> DataFrame:
    """Watch-list rows that cannot be requested, with the reason."""
    reason = F.when(F.col("n_pages").isNull(), F.lit("missing_n_pages")).otherwise(F.lit("n_pages_below_1"))
    return watch.where(F.col("n_pages").isNull() | (F.col("n_pages") < 1)).select(
        "term_id", "search_term", "n_pages", reason.alias("reason")
    )


def build_search_requests(
    watch: DataFrame,
    url_prefix: str = REQUEST_URL_PREFIX,
    url_suffix: str = REQUEST_URL_SUFFIX,
    n_pages: int | None = None,
) -> DataFrame:
    """One fetch request per requestable watch row and page 1..n_pages, with its URL.

    The URL is ``url_prefix + term + url_suffix + page``, the term inserted as
    typed (a '+' stands for a space). ``n_pages`` requests the same number of
    pages for every term instead of each row's own count; it must be at least 1.
    """
    if n_pages is not None:
        if n_pages < 1:
            raise ValueError("n_pages must be at least 1")
        watch = watch.withColumn("n_pages", F.lit(int(n_pages)))
    pages = requestable(watch).select(
        "term_id", "search_term", F.explode(F.sequence(F.lit(1), F.col("n_pages"))).alias("page_number")
    )
    url = F.concat(F.lit(url_prefix), F.col("search_term"), F.lit(url_suffix), F.col("page_number").cast("string"))
    return pages.select("term_id", "search_term", F.col("page_number").cast("int"), url.alias("url"))


def requested_pages(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Stored rows of the pages that a request asks for (same term and page number), copies included."""
    wanted = requests.select("search_term", "page_number").distinct()
    return pages.join(wanted, ["search_term", "page_number"], "left_semi")


def select_stored_pages(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Stored pages that answer a request (same term and page number), each page_id once.

    The result holds the markup, and few pages have copies. A Bloom filter of the repeated
    page ids, made from the ids alone, tells the pages that may have one; only their markup
    is shuffled.
    """
    columns = ["page_id", "search_term", "page_number", "fetched_at", "html"]
    matched = requested_pages(pages, requests).select(columns)
    repeated = pages.groupBy("page_id").agg(F.count("*").alias("n")).where("n > 1")
    may_repeat = may_hold(bloom_filter(repeated, "page_id"), F.col("page_id"))
    return matched.where(~may_repeat).unionByName(matched.where(may_repeat).dropDuplicates(["page_id"]))


def search_term_coverage(watch: DataFrame, pages: DataFrame) -> DataFrame:
    """Per requestable watch row: requested pages, stored pages, missing pages, fetches.

    Pages are first reduced to one row per (term, page number) holding the
    number of distinct fetches, so the hot term adds only a few rows to the join.
    """
    fetched = (
        pages.select("search_term", "page_number", "page_id")
        .distinct()
        .groupBy("search_term", "page_number")
        .agg(F.count(F.lit(1)).alias("fetches"))
    )
    wanted = requestable(watch).select("term_id", "search_term", "n_pages")
    joined = wanted.join(fetched, "search_term", "left")
    in_range = (F.col("page_number") >= 1) & (F.col("page_number") <= F.col("n_pages"))
    agg = joined.groupBy("term_id", "search_term", "n_pages").agg(
        F.count_if(in_range).alias("n_stored"),
        F.coalesce(F.sum(F.when(in_range, F.col("fetches"))), F.lit(0)).alias("n_fetches"),
    )
    return agg.select(
        "term_id",
        "search_term",
        F.col("n_pages").cast("int").alias("n_requested"),
        F.col("n_stored").cast("int"),
        (F.col("n_pages") - F.col("n_stored")).cast("int").alias("n_missing"),
        F.col("n_fetches").cast("long"),
    )


def price_band_sale_rates(clean: DataFrame, n_bands: int = 10, accuracy: int = 10_000) -> DataFrame:
    """Per search term and price band: listings, sales, sale share and price range.

    Bands cut each term's prices at its approximate quantiles (tenths by
    default); a listing's band is the number of cut points below its price,
    so bands are ordered by price and equal prices share a band. Quantile
    sketches merge map-side, and the cut table has one row per term.
    """
    probs = [i / n_bands for i in range(1, n_bands)]
    cuts = clean.groupBy("search_term").agg(F.percentile_approx("price", probs, accuracy).alias("cuts"))
    banded = clean.join(cuts, "search_term").withColumn(
        "band", F.size(F.filter("cuts", lambda c: c < F.col("price")))
    )
    agg = banded.groupBy("search_term", "band").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count_if("sold_ind").alias("n_sold"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return agg.select(
        "search_term",
        F.col("band").cast("int"),
        "n_listings",
        "n_sold",
        (F.col("n_sold") / F.col("n_listings")).alias("sold_rate"),
        "min_price",
        "max_price",
    )


def near_duplicate_listings(deduped: DataFrame) -> DataFrame:
    """Per search term: kept listings whose title and price recur with another bid count.

    Dedup keeps listings apart when only the bid count differs, which is how
    the same auction looks when fetched before and after another bid. This
    counts, per term of the kept row, how many kept listings share their
    (normalised title, price) with at least one other kept listing. Group
    sizes are counted map-side first; the join back is on the group key, and
    adaptive execution splits a hot group.
    """
    sizes = deduped.groupBy("ad_title", "price").agg(F.count(F.lit(1)).alias("_group_rows"))
    joined = deduped.join(sizes, ["ad_title", "price"])
    agg = joined.groupBy("search_term").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count_if(F.col("_group_rows") > 1).alias("n_near_duplicates"),
    )
    return agg.withColumn("near_duplicate_share", F.col("n_near_duplicates") / F.col("n_listings"))


def selling_word_pairs(clean: DataFrame, lexicon: DataFrame, group: str, min_share: float = 0.01) -> DataFrame:
    """Per group, how often listings whose title has two of its lexicon's words sell, and against all its listings.

    Only pairs that at least ``min_share`` of the group's listings hold count. A word must
    stand in the title as a word of its own. Titles with the same words are put together
    first, so a frequent title is paired once a task.
    """
    words = lexicon.groupBy(group).agg(F.collect_list("term").alias("kept"))
    held = F.array_sort(F.array_intersect(title_tokens("ad_title"), "kept"))
    alike = clean.join(words, group).groupBy(group, held.alias("words"))
    alike = alike.agg(F.count("*").alias("n"), F.count_if("sold_ind").alias("sold")).where(F.size("words") > 1)
    later = lambda i: F.slice("words", i + 2, F.size("words"))
    pair = lambda a, i: F.transform(later(i), lambda b: F.struct(a.alias("word_a"), b.alias("word_b")))
    pairs = alike.select(group, "n", "sold", F.explode(F.flatten(F.transform("words", pair))).alias("pair"))
    counts = pairs.groupBy(group, "pair").agg(F.sum("n").alias("n_listings"), F.sum("sold").alias("n_sold"))
    sizes = clean.groupBy(group).agg(F.count("*").alias("n"), F.count_if("sold_ind").alias("sold"))
    rate = F.col("n_sold") / F.col("n_listings")
    return (
        counts.join(sizes, group)
        .where(F.col("n_listings") >= F.lit(float(min_share)) * F.col("n").cast("double"))
        .select(
            group,
            "pair.word_a",
            "pair.word_b",
            "n_listings",
            "n_sold",
            rate.alias("sold_rate"),
            F.when(F.col("sold") > 0, rate / (F.col("sold") / F.col("n"))).alias("lift"),
        )
    )


def training_request_skew(clean: DataFrame, requests: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mean of every feature over training listings, over requests as typed, and over requests with normalised titles.

    ``requests`` are valid ones with an integer ``price_value``. For a word the mean is the
    share of titles that contain it. Each side is read once and leaves a few counts a task.
    """
    words = F.array(*map(F.lit, collect_lexicon(lexicon))).cast("array<string>")
    found = lambda title: F.filter(words, lambda word: title.contains(word))
    exact = lambda price: F.sum(F.col(price).cast("decimal(20,0)")).cast("double")

    def counted(side: DataFrame, price: str, **titles) -> DataFrame:
        """Per feature (null for the price), its sum under each title's name, and the side's rows."""
        hits = F.flatten(F.array(*(F.transform(found(t), lambda w: F.struct(w.alias("w"), F.lit(n).alias("t"))) for n, t in titles.items())))
        per_word = side.select(F.explode(hits).alias("hit")).groupBy("hit.w")
        per_word = per_word.agg(*(F.count_if(F.col("hit.t") == n).cast("double").alias(n) for n in titles))
        return per_word.unionByName(side.agg(F.lit(None).cast("string").alias("w"), *(exact(price).alias(n) for n in titles)))

    train = counted(clean, "price", train=F.col("ad_title"))
    asked = counted(requests, "price_value", request=F.col("ad_title"), normalized=normalize_title("ad_title"))
    slots = feature_names(lexicon).withColumn("w", F.when(F.col("feature_index") > 0, F.substr("feature", F.lit(5))))
    rows = {"train": clean.select(F.count("*")).scalar(), "request": requests.select(F.count("*")).scalar()}
    rows["normalized"] = rows["request"]
    for side in (train, asked):
        slots = slots.join(side.withColumnRenamed("w", "_w"), F.expr("w <=> _w"), "left").drop("_w")
    means = [
        F.when(n > 0, F.coalesce(name, F.lit(0.0)) / n).alias(f"{name}_mean") for name, n in rows.items()
    ]
    return slots.select("feature_index", "feature", *means)
