"""Product and partner code expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five subtotal labels that stand in the partner column instead of a country.
TOTAL_LABELS = ("TOT", "TOT (BoP basis)", "TOT (OMT FOB)", "TOT (OMT CIF)", "TOT (OMT VFD)")

# \z ends the text; $ would also match before a final line break.
_WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
_ZERO = r"^[+-]?0+\z"


def whole_number(code: Column) -> Column:
    """The code read as a whole number, else null.

    The text is trimmed of surrounding spaces and must then be an optional sign
    followed by ASCII digits only, so ``'0401'`` reads as 401 while ``'0401.0'``,
    ``'44-03'`` and ``'n/a'`` read as nothing.
    """
    text = F.trim(code)
    return F.when(text.rlike(_WHOLE_NUMBER), text.try_cast("decimal(38,0)"))


def is_product_code(code: Column) -> Column:
    """True when the code reads as a whole number other than zero, else false.

    Zero codes (``'0'``, ``'00'``) are totals over all goods, and null or
    non-numeric codes name no product. The test is on the text, so it holds
    for whole numbers of any length.
    """
    text = F.trim(code)
    return F.coalesce(text.rlike(_WHOLE_NUMBER) & ~text.rlike(_ZERO), F.lit(False))


def roll_up_goods_code(code: Column, product_type: Column) -> Column:
    """Shorten goods codes by text length: 4 characters keep 2, 3 keep 1.

    Length counts characters, spaces included, and nothing is padded, so
    ``'401'`` becomes ``'4'`` while ``'0401'`` becomes ``'04'``. Services codes
    and goods codes of any other length are unchanged.
    """
    goods = product_type == "Goods"
    length = F.length(code)
    return (
        F.when(goods & (length == 4), F.substring(code, 1, 2))
        .when(goods & (length == 3), F.substring(code, 1, 1))
        .otherwise(code)
    )


def is_partner(country_code: Column, labels=TOTAL_LABELS) -> Column:
    """True for a real partner: not null and not exactly one of the subtotal labels."""
    return country_code.isNotNull() & ~country_code.isin(*labels)
