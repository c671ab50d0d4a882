"""Brazilian tax ids (CPF), e-mail addresses and phone numbers.

CPF check digits: with the first nine digits weighted 10 down to 2, the first
check digit is (10 x sum mod 11) mod 10; the second uses the first ten digits
weighted 11 down to 2 the same way. A CPF whose eleven digits are all equal
is invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dots, dashes and spaces are formatting inside a CPF.
_CPF_SEPARATORS = r"[.\- ]"
# A trimmed e-mail with one '@', text on both sides and no inner space.
_EMAIL_SHAPE = r"^[^@\s]+@[^@\s]+$"


def cpf_stripped(cpf: Column) -> Column:
    return F.regexp_replace(cpf, _CPF_SEPARATORS, "")


def cpf_is_missing(cpf: Column) -> Column:
    return cpf.isNull() | (F.trim(cpf) == "")


def cpf_digits(cpf: Column) -> Column:
    """The eleven CPF digits, left-padding 9 or 10 digits; NULL otherwise."""
    s = cpf_stripped(cpf)
    return F.when(~cpf_is_missing(cpf) & s.rlike(r"^[0-9]{9,11}$"), F.lpad(s, 11, "0"))


def _digit(d: Column, i: int) -> Column:
    return F.substring(d, i, 1).cast("int")


def _check_digit(d: Column, n: int) -> Column:
    total = None
    for i in range(1, n + 1):
        term = _digit(d, i) * F.lit(n + 2 - i)
        total = term if total is None else total + term
    return F.pmod(F.pmod(total * F.lit(10), F.lit(11)), F.lit(10))


def cpf_check_ok(digits: Column) -> Column:
    """True when both check digits match and not all digits are equal."""
    return (
        (_check_digit(digits, 9) == _digit(digits, 10))
        & (_check_digit(digits, 10) == _digit(digits, 11))
        & ~digits.rlike(r"^([0-9])\1{10}$")
    )


def cpf_status(cpf: Column) -> Column:
    d = cpf_digits(cpf)
    return (
        F.when(cpf_is_missing(cpf), F.lit("missing"))
        .when(d.isNull(), F.lit("malformed"))
        .when(cpf_check_ok(d), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )


def cpf_valid_digits(cpf: Column) -> Column:
    """The eleven digits of a valid CPF, else NULL."""
    d = cpf_digits(cpf)
    return F.when(cpf_check_ok(d), d)


def email_clean(email: Column) -> Column:
    return F.lower(F.trim(email))


def email_is_valid(email: Column) -> Column:
    return F.coalesce(email_clean(email).rlike(_EMAIL_SHAPE), F.lit(False))


def email_has_one_at(email: Column) -> Column:
    """Trimmed, lower-cased e-mail with one '@' and text on both sides
    (inner spaces allowed)."""
    return F.coalesce(email_clean(email).rlike(r"^[^@]+@[^@]+$"), F.lit(False))


def email_domain(email: Column) -> Column:
    """Domain of a valid e-mail, '(invalid)' or '(missing)'."""
    e = email_clean(email)
    return (
        F.when(e.isNull() | (e == ""), F.lit("(missing)"))
        .when(e.rlike(_EMAIL_SHAPE), F.substring_index(e, "@", -1))
        .otherwise(F.lit("(invalid)"))
    )


def phone_digits(phone: Column) -> Column:
    return F.regexp_replace(phone, r"[^0-9]", "")
