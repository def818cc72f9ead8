"""Column expressions shared by the operators (JVM-side, no Python UDFs)."""

from cadlake.functions.ids import cnpj_root, digits_only, mask_cnpj, strip_mask
from cadlake.functions.json import is_json_object
from cadlake.functions.text import fold, trim_ws, upper_trim, compose_address, activities_text

__all__ = [
    "activities_text",
    "cnpj_root",
    "compose_address",
    "digits_only",
    "fold",
    "is_json_object",
    "mask_cnpj",
    "strip_mask",
    "trim_ws",
    "upper_trim",
]
