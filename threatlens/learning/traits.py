"""Categorical request features for models that use both text and numeric fields.

Features are SQL expressions so that they can be saved with a pipeline. They are never null and contain
no attack-specific rules. Together they cover the full path, query string and user agent.
"""

_ROUTE_SQL = "regexp_replace(substring_index(url_path, '?', 1), '[0-9]+', '0')"
_QUERY_SQL = "regexp_replace(regexp_extract(url_path, '(?s)[?].*', 0), '[0-9]+', '0')"
_WORD_OR_SYMBOL = r"r'[\p{L}\p{N}]+|\S'"


def _log2_bucket_sql(value: str) -> str:
    return f"if({value} < 0, -1, floor(log2({value} + 1D)))"


CATEGORICAL_FEATURES = {
    name: f"coalesce(string({expression}), '<none>')"
    for name, expression in {
        "method": "http_method",
        "route": _ROUTE_SQL,
        "query_string": _QUERY_SQL,
        "client": "user_agent",
        "status": "response_status",
        "size": _log2_bucket_sql("response_size"),
        "latency": _log2_bucket_sql("latency_ms"),
    }.items()
}

# One token per feature, plus feature crosses with the route because normal values vary by route.
_TOKEN_EXPRS = [
    *(f"concat('{name}=', {name})" for name in CATEGORICAL_FEATURES),
    *(
        f"concat('{name}=', {name}, ' on ', route)"
        for name in CATEGORICAL_FEATURES
        if name not in ("route", "client")
    ),
]

# Tokenize the long text fields into words and symbols so that models generalise to unseen values.
_WORD_EXPRS = [
    f"transform(regexp_extract_all(lower({name}), {_WORD_OR_SYMBOL}, 0), word -> concat('{name} has ', word))"
    for name in ("query_string", "client")
]

# Statements for MLlib's SQLTransformer.
ADD_FEATURES_SQL = f"SELECT *, {', '.join(f'{expression} AS {name}' for name, expression in CATEGORICAL_FEATURES.items())} FROM __THIS__"
ADD_TOKENS_SQL = f"SELECT *, concat(array({', '.join(_TOKEN_EXPRS)}), {', '.join(_WORD_EXPRS)}) AS tokens FROM __THIS__"
