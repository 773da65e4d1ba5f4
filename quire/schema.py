"""Schemas of the landing tables, the page body and the flat ``books`` store.

Tables are always read with these schemas: inference would turn free-text keys
such as ``'007'`` into numbers and loses the distinction between ``''`` and NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 25 columns of the flat books table, in store order, with their types.
BOOK_FIELDS: list[tuple[str, T.DataType]] = [
    ("book_id", T.StringType()),
    ("search_key", T.StringType()),
    ("book_title", T.StringType()),
    ("book_subtitle", T.StringType()),
    ("book_authors", T.StringType()),
    ("book_description", T.StringType()),
    ("industryIdentifiers", T.StringType()),
    ("text_readingModes", T.BooleanType()),
    ("image_readingModes", T.BooleanType()),
    ("pageCount", T.LongType()),
    ("categories", T.StringType()),
    ("book_language", T.StringType()),
    ("imageLinks", T.StringType()),
    ("ratingsCount", T.LongType()),
    ("averageRating", T.DoubleType()),
    ("country", T.StringType()),
    ("saleability", T.StringType()),
    ("isEbook", T.BooleanType()),
    ("amount_listPrice", T.DoubleType()),
    ("currencyCode_listPrice", T.StringType()),
    ("amount_retailPrice", T.DoubleType()),
    ("currencyCode_retailPrice", T.StringType()),
    ("buyLink", T.StringType()),
    ("publish_year", T.StringType()),
    ("publisher", T.StringType()),
]
BOOK_COLUMNS: list[str] = [name for name, _ in BOOK_FIELDS]
BOOKS_SCHEMA = T.StructType([T.StructField(n, t) for n, t in BOOK_FIELDS])

PRICE = T.StructType([
    T.StructField("amount", T.DoubleType()),
    T.StructField("currencyCode", T.StringType()),
])

VOLUME_INFO = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("subtitle", T.StringType()),
    T.StructField("authors", T.ArrayType(T.StringType())),
    T.StructField("publisher", T.StringType()),
    T.StructField("publishedDate", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("industryIdentifiers", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("identifier", T.StringType()),
    ]))),
    T.StructField("readingModes", T.StructType([
        T.StructField("text", T.BooleanType()),
        T.StructField("image", T.BooleanType()),
    ])),
    T.StructField("pageCount", T.LongType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("averageRating", T.DoubleType()),
    T.StructField("ratingsCount", T.LongType()),
    T.StructField("language", T.StringType()),
    T.StructField("imageLinks", T.StructType([
        T.StructField("smallThumbnail", T.StringType()),
        T.StructField("thumbnail", T.StringType()),
    ])),
])

SALE_INFO = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("saleability", T.StringType()),
    T.StructField("isEbook", T.BooleanType()),
    T.StructField("listPrice", PRICE),
    T.StructField("retailPrice", PRICE),
    T.StructField("buyLink", T.StringType()),
])

# One volume of a result page.  JSON may write a count as 300.0, which only reads as a double.
VOLUME = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("volumeInfo", T.StructType([
        T.StructField(f.name, T.DoubleType() if f.dataType == T.LongType() else f.dataType) for f in VOLUME_INFO])),
    T.StructField("saleInfo", SALE_INFO),
])

# Name of the column that receives the raw text of a body that is not a JSON object.
CORRUPT_BODY = "_corrupt_body"

# A result page body.  Only ``items`` is read; the corrupt-record column marks bodies
# that are truncated or otherwise not a JSON object.
PAGE_BODY = T.StructType([
    T.StructField("items", T.ArrayType(VOLUME)),
    T.StructField(CORRUPT_BODY, T.StringType()),
])

HARVEST_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("search_key", T.StringType()),
    T.StructField("requested", T.DoubleType()),
    T.StructField("requested_at", T.TimestampType()),
])

RESULT_PAGES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("search_key", T.StringType()),
    T.StructField("start_index", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

VOLUME_RECORDS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("search_key", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("id", T.StringType()),
    T.StructField("volumeInfo", VOLUME_INFO),
    T.StructField("saleInfo", SALE_INFO),
    T.StructField("landed_at", T.TimestampType()),
])

BOOK_BATCHES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("staged_at", T.TimestampType()),
    ]
    + list(BOOKS_SCHEMA.fields)
)

STORE_COMMANDS = T.StructType([
    T.StructField("command_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("search_key", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("issued_at", T.TimestampType()),
])

TABLES: dict[str, T.StructType] = {
    "harvest_requests": HARVEST_REQUESTS,
    "result_pages": RESULT_PAGES,
    "volume_records": VOLUME_RECORDS,
    "books": BOOKS_SCHEMA,
    "book_batches": BOOK_BATCHES,
    "store_commands": STORE_COMMANDS,
}

# Columns whose equal values mark rows that are copies of one another.
COPY_KEYS: dict[str, list[str]] = {
    "result_pages": ["request_id", "start_index", "fetched_at"],
    "volume_records": ["request_id", "seq"],
    "book_batches": ["batch_id", "seq"],
    "store_commands": ["command_id"],
}
