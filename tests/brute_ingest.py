"""Row-by-row classification of broker records in plain Python, for tests only.

Uses ``json`` and ``ast.parse`` (a parser; nothing is evaluated).
"""

from __future__ import annotations

import ast
import datetime as dt
import json
import math
import re

FEEDBACK_KEYS = ["likes_itinerary", "dislikes_itinerary", "feedback_likes", "feedback_dislikes"]


class NotLegacy(Exception):
    pass


def _scalar(node):
    if isinstance(node, ast.Constant):
        v = node.value
        if v is None or isinstance(v, (bool, str, int)):
            return v
        if isinstance(v, float) and math.isfinite(v):
            return v
        raise NotLegacy
    if isinstance(node, ast.UnaryOp) and isinstance(node.op, ast.USub) and isinstance(node.operand, ast.Constant):
        v = node.operand.value
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return -v
    if (
        isinstance(node, ast.Call)
        and isinstance(node.func, ast.Attribute)
        and node.func.attr == "date"
        and isinstance(node.func.value, ast.Name)
        and node.func.value.id == "datetime"
        and len(node.args) == 3
        and not node.keywords
        and all(isinstance(a, ast.Constant) and type(a.value) is int and a.value >= 0 for a in node.args)
    ):
        y, m, d = (a.value for a in node.args)
        return f"{y:04d}-{m:02d}-{d:02d}"
    raise NotLegacy


def _value(node):
    if isinstance(node, ast.List):
        return [_scalar(e) for e in node.elts]
    return _scalar(node)


def legacy_to_obj(text: str):
    try:
        tree = ast.parse(text, mode="eval")
    except (SyntaxError, ValueError):
        return None
    body = tree.body
    if not isinstance(body, ast.Dict):
        return None
    try:
        out = {}
        for k, v in zip(body.keys, body.values):
            if not (isinstance(k, ast.Constant) and isinstance(k.value, str)):
                return None
            out[k.value] = _value(v)
        return out
    except NotLegacy:
        return None


def parse_payload(value: bytes | None):
    """(object, legacy) or (None, False)."""
    if value is None:
        return None, False
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None, False
    try:
        obj = json.loads(text)
        return (obj, False) if isinstance(obj, dict) else (None, False)
    except ValueError:
        pass
    obj = legacy_to_obj(text)
    return (obj, True) if obj is not None else (None, False)


def _is_int_or_text(x):
    return isinstance(x, str) or (isinstance(x, int) and not isinstance(x, bool))


def _is_number_or_null(x):
    return x is None or (isinstance(x, (int, float)) and not isinstance(x, bool))


def _text_list_or_null(x):
    return x is None or (isinstance(x, list) and all(isinstance(e, str) for e in x))


def _iso_date(x):
    if isinstance(x, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", x):
        try:
            return dt.date.fromisoformat(x)
        except ValueError:
            return None
    return None


def legacy_payload(value):
    """(payload object, legacy) as ingest_legacy_messages defines them: any valid JSON
    as itself, legacy dict text as its object, else (None, False)."""
    if value is None:
        return None, False
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None, False
    try:
        return json.loads(text), False
    except ValueError:
        pass
    obj = legacy_to_obj(text)
    return (obj, True) if obj is not None else (None, False)


def classify(topic: str, value):
    """(kind, reason, typed fields dict)."""
    obj, _ = parse_payload(value)
    if obj is None:
        return "reject", "malformed", {}
    if topic == "user_activity":
        if "hotel_viewed" in obj:
            if obj.get("customer_id") is None:
                return "reject", "missing_key", {}
            if not (_is_int_or_text(obj["customer_id"]) and (obj["hotel_viewed"] is None or isinstance(obj["hotel_viewed"], str))):
                return "reject", "wrong_type", {}
            return "view", None, {"customer_id": str(obj["customer_id"]), "hotel_viewed": obj["hotel_viewed"]}
        if any(k in obj for k in FEEDBACK_KEYS):
            flags_ok = all(obj.get(k) is None or isinstance(obj.get(k), bool) for k in FEEDBACK_KEYS[:2])
            lists_ok = all(_text_list_or_null(obj.get(k)) for k in FEEDBACK_KEYS[2:])
            if not (flags_ok and lists_ok):
                return "reject", "wrong_type", {}
            return "feedback", None, {k: obj.get(k) for k in FEEDBACK_KEYS}
        return "reject", "missing_key", {}
    if not all(k in obj for k in ("customer_id", "location", "guests")) or obj["customer_id"] is None:
        return "reject", "missing_key", {}
    if not (
        _is_int_or_text(obj["customer_id"])
        and (obj["location"] is None or isinstance(obj["location"], str))
        and _is_number_or_null(obj["guests"])
    ):
        return "reject", "wrong_type", {}
    return "search", None, {
        "customer_id": str(obj["customer_id"]),
        "location": obj["location"],
        "check_in_date": _iso_date(obj.get("check_in_date")),
        "check_out_date": _iso_date(obj.get("check_out_date")),
        "guests": None if obj["guests"] is None else float(obj["guests"]),
    }
