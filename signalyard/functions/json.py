"""JSON helpers built on Spark's VARIANT type.

All parsing happens in the JVM. A payload is parsed once into a variant and the
nested OTLP lists are walked with ``variant_get`` and higher-order array
functions, so a message is reduced to the few values a job needs without
exploding it or leaving whole-stage code generation.
"""

from __future__ import annotations


def whole_json_sql(text: str) -> str:
    """SQL for: ``text`` parsed as exactly one JSON value, as a variant, or null.

    Spark's parsers stop after the first complete value and ignore what follows.
    Parsing ``[text\\n,0]`` instead makes trailing text visible: it either breaks
    the array or changes its length, so only a lone value yields ``[value, 0]``.
    Bare ``NaN`` and ``Infinity`` are accepted; single quotes, comments and
    unquoted control characters are not.
    """
    wrapped = (f"from_json(concat('[', {text}, '\\n,0]'), 'variant', "
               f"map('allowSingleQuotes', 'false'))")
    return (f"(CASE WHEN variant_get({wrapped}, '$[1]', 'int') = 0 "
            f"AND variant_get({wrapped}, '$[2]') IS NULL "
            f"THEN variant_get({wrapped}, '$[0]') END)")


def is_object_sql(v: str) -> str:
    """True when the variant ``v`` is a JSON object (no copy of its content)."""
    return f"(try_variant_get({v}, '$', 'struct<>') IS NOT NULL)"


def list_of_sql(parent: str, field: str) -> str:
    """Elements of list ``field`` of object ``parent`` as array<variant>.

    A missing field or an empty object is an empty list; an array is its
    elements; anything else (null, a number, a non-empty object) is SQL NULL,
    which makes ``flatten`` over the levels NULL as well.
    """
    sub = f"variant_get({parent}, '$.{field}')"
    return (f"(CASE WHEN {sub} IS NULL THEN CAST(array() AS array<variant>) "
            f"WHEN try_variant_get({sub}, '$', 'array<variant>') IS NOT NULL "
            f"THEN try_variant_get({sub}, '$', 'array<variant>') "
            f"WHEN size(try_variant_get({sub}, '$', 'map<string,variant>')) = 0 "
            f"THEN CAST(array() AS array<variant>) END)")


def nested_list_sql(root: str, fields: list[str]) -> str:
    """Walk ``root.f1[].f2[]...`` and return the innermost elements, or NULL.

    Every element on the path must be an object; one that is not (or a list
    that is neither missing, an array nor an empty object) makes the result
    NULL, mirroring a strict reader that gives up on the message.
    """
    level = f"(CASE WHEN {is_object_sql(root)} THEN {list_of_sql(root, fields[0])} END)"
    for i, field in enumerate(fields[1:]):
        x = f"e{i}"
        level = (f"flatten(transform({level}, {x} -> CASE WHEN {is_object_sql(x)} "
                 f"THEN {list_of_sql(x, field)} END))")
    return level


def otlp_value_text_sql(v: str) -> str:
    """Text of an OTLP ``AnyValue`` object: string, int, double or bool as
    written, arrays and key-value lists as compact JSON."""
    return (f"coalesce(try_variant_get({v}, '$.stringValue', 'string'), "
            f"try_variant_get({v}, '$.intValue', 'string'), "
            f"try_variant_get({v}, '$.doubleValue', 'string'), "
            f"try_variant_get({v}, '$.boolValue', 'string'), "
            f"to_json(variant_get({v}, '$.arrayValue')), "
            f"to_json(variant_get({v}, '$.kvlistValue')))")


_ATTR_VALUE = "variant_get(attr_a, '$.value')"


def otlp_attributes_sql(attrs: str, dots: str = ".") -> str:
    """map<string,string> from an OTLP attribute list (array<variant>).

    ``dots`` replaces the dots of keys. Entries without a string key are
    skipped; a key repeated after that keeps its last value. The entries are
    read once and sorted by key and place, so the last of a key is the one
    before another key.
    """
    entries = (f"transform(filter(coalesce({attrs}, CAST(array() AS array<variant>)), "
               f"attr_a -> try_variant_get(attr_a, '$.key', 'string') IS NOT NULL), "
               f"(attr_a, attr_i) -> struct(replace(try_variant_get(attr_a, '$.key', 'string'), '.', '{dots}') AS k, "
               f"attr_i AS i, {otlp_value_text_sql(_ATTR_VALUE)} AS v))")
    last_wins = "filter(attr_s, (attr_e, attr_i) -> NOT (get(attr_s, attr_i + 1).k <=> attr_e.k))"
    # The sorted list is the only element of an array, which gives it a name.
    return (f"element_at(transform(array(sort_array({entries})), attr_s -> "
            f"map_from_entries(transform({last_wins}, attr_e -> struct(attr_e.k, attr_e.v)))), 1)")


def resource_attr_sql(resource_attrs: str, key: str) -> str:
    """Text value of one resource attribute from an OTLP attribute list."""
    hit = (f"filter(coalesce({resource_attrs}, CAST(array() AS array<variant>)), "
           f"res_a -> try_variant_get(res_a, '$.key', 'string') = '{key}')")
    last_value = f"variant_get(element_at({hit}, -1), '$.value')"
    return f"(CASE WHEN size({hit}) > 0 THEN {otlp_value_text_sql(last_value)} END)"


def variant_kind_sql(v: str) -> str:
    """Coarse JSON kind of a variant: NUMBER, BOOLEAN, STRING, NULL, OBJECT,
    ARRAY, or SQL NULL when ``v`` itself is SQL NULL (a missing key)."""
    s = f"schema_of_variant({v})"
    return (f"(CASE WHEN {v} IS NULL THEN NULL "
            f"WHEN {s} = 'BOOLEAN' THEN 'BOOLEAN' "
            f"WHEN {s} = 'STRING' THEN 'STRING' "
            f"WHEN {s} = 'VOID' THEN 'NULL' "
            f"WHEN {s} LIKE 'OBJECT%' THEN 'OBJECT' "
            f"WHEN {s} LIKE 'ARRAY%' THEN 'ARRAY' "
            f"ELSE 'NUMBER' END)")
