"""Pure-Python, per-message reference decoder used to verify the Spark decoding stages."""

import json
import re

TRIM_CHARS = "".join(map(chr, range(0x21)))
HEADER_KEYS = "timestamp sendingApplication receivingApplication messageId hmisCode mflCode messageType"
BODY_KEYS = (
    "patientGuid artNumber hmisCode nextVisitDate transactionTime dispensationDate clinician "
    "clinicianId prescriptionUuid"
)
TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


class MultiValueJsonObject(dict):
    """A JSON object that retains all values of duplicate keys, including overwritten ones."""

    def __init__(self, pairs=()):
        super().__init__(pairs)
        self.pairs = pairs

    def read(self, key, convert):
        return [None, *(convert(value) for name, value in self.pairs if name == key)][
            -1
        ]


def parse_first_json_value(text, **options):
    def reject_constant(constant):
        raise ValueError(constant)

    decoder = json.JSONDecoder(parse_constant=reject_constant, **options)
    return decoder.raw_decode((text or "").lstrip(" \t\r\n"))[0]


def header(text):
    """Return the decode status and, if it is ``ok``, the seven header fields."""
    if not (text or "").strip(TRIM_CHARS):
        return "empty_message", None
    try:
        header_fields = _root(text).read("msh", _parse_header)
    except ValueError:
        return "parse_error", None
    return ("missing_header", None) if header_fields is None else ("ok", header_fields)


def dispensation(text):
    """Return the decode status and, if it is ``ok``, the header fields, body fields and drug list."""
    status, header_fields = header(text)
    if status in ("empty_message", "parse_error"):
        return "parse_error", None
    root = _root(text)
    try:
        body_fields = [root.read(key, _parse_text) for key in BODY_KEYS.split()]
        drugs = root.read("dispensedDrugs", _parse_drugs)
    except (ValueError, OverflowError):
        return "parse_error", None
    return status, header_fields and [*header_fields, *body_fields, drugs]


def _require_type(value, *allowed_types):
    if value is not None and type(value) not in allowed_types:
        raise ValueError(value)
    return value


def _root(text):
    return (
        _require_type(
            parse_first_json_value(text, object_pairs_hook=MultiValueJsonObject),
            MultiValueJsonObject,
        )
        or MultiValueJsonObject()
    )


def _parse_header(msh):
    if _require_type(msh, MultiValueJsonObject) is None:
        return None
    return [msh.read(key, _parse_text) for key in HEADER_KEYS.split()]


def _parse_text(value):
    _require_type(value, str, int, float, bool)
    return value if value is None or isinstance(value, str) else json.dumps(value)


def _parse_number(value, convert, pattern):
    if isinstance(_require_type(value, str, int, float), str):
        value = (
            None if value.strip(TRIM_CHARS) in ("", "null") else value.strip(TRIM_CHARS)
        )
        if value and not re.fullmatch(pattern, value, re.ASCII):
            raise ValueError(value)
    return (
        None
        if value is None
        else convert(str(value) if isinstance(value, int) else value)
    )


def _parse_quantity(value):
    quantity = _parse_number(value, int, r"[+-]?\d+")
    if not -(2**31) <= (quantity or 0) < 2**31:
        raise ValueError(quantity)
    return quantity


def _parse_dose(value):
    if value in ("NaN", "Infinity", "-Infinity", "INF", "-INF"):
        return float(value)
    return _parse_number(value, float, r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def _parse_drugs(drugs):
    return _require_type(drugs, list) and [_parse_drug(drug) for drug in drugs]


def _parse_drug(drug):
    if _require_type(drug, MultiValueJsonObject) is None:
        return None
    return (
        drug.read("mslDrugId", _parse_text),
        drug.read("quantityDispensed", _parse_quantity),
        drug.read("doseStrength", _parse_text),
        drug.read("unitQuantityPerDose", _parse_dose),
        drug.read("frequency", _parse_text),
        drug.read("unitOfMeasurement", _parse_text),
        drug.read("medicationId", _parse_text),
    )
