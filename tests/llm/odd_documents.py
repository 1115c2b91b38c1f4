"""Small made-up documents with every oddity that the operators promise to bear."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, hash string"
LONG = "A long text without end " * 5000
ROWS = [
    (1, "One two three four. Five six seven.", "en", "a", 35, "x", "y"),
    (2, "One two three four. Five six seven.", "en", "b", 35, None, None),
    (2, "One two three four. Five six seven.", "en", "b", 35, None, None),
    (3, None, None, None, None, None, None),
    (None, "No id here", "de", "a", 10, None, None),
    (None, "", "de", None, 0, None, None),
    (4, "", "fr", "a", 0, None, None),
    (5, " \n\t ", "fr", "c", 4, None, None),
    (6, LONG, "en", "a", len(LONG), None, None),
    (7, "Ünï \U0001f600 çödé\r\nzwei\x00drei", "xx", "b", 20, None, None),
]


def documents(spark, rows=None):
    return spark.createDataFrame(ROWS if rows is None else rows, SCHEMA)
