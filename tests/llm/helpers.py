"""Small tables that the tests build."""

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, size string, target string"


def documents(spark, rows):
    """Documents from (doc_id, text[, lang[, source]]), with two columns whose names clash with results."""
    full = [(*r, *[None] * (4 - len(r)), len(r[1] or ""), "own size", "own target") for r in rows]
    return spark.createDataFrame(full, DOCUMENT)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}
