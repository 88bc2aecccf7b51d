"""Ledger key expressions: the current collision-free key and the three formats found in legacy stores."""

from cardsieve.functions.numbers import format_double

RANDOM_KEY_EXPR = "replace(uuid(), '-', '')"


def identity_key(card_id: str, amount: str, ts: str) -> str:
    """Build a collision-free composite key from the card ID, amount and epoch seconds.

    An amount that is not a whole number of cents is formatted in hexadecimal, which is exact on every JDK.
    """
    decimal_amount = f"try_cast({amount} AS DECIMAL(15, 2))"
    formatted_amount = f"if(double({decimal_amount}) = {amount}, string({decimal_amount}), format_string('%a', {amount}))"
    return f"concat_ws(':', {card_id}, {formatted_amount}, unix_seconds({ts}))"


def is_card_number(card_id: str) -> str:
    """Check that a card ID consists of 1 to 18 digits, making it valid input for both legacy checksums."""
    return rf"coalesce({card_id} RLIKE r'^\d{{1,18}}\z', false)"


def checksum(text: str) -> str:
    return f"crc32(encode({text}, 'UTF-8'))"


def legacy_batch_key(card_id: str, amount: str) -> str:
    """Return the CRC-32 of the *sum* of card number and amount. This key ignores time, so it collides often."""
    return checksum(format_double(f"double({card_id}) + {amount}"))


def legacy_stream_key_input(card_id: str, amount: str, ts: str) -> str:
    """Concatenate card number, amount and epoch milliseconds into the CRC-32 input for the legacy stream key."""
    return f"concat(string(bigint({card_id})), {format_double(amount)}, string(unix_millis({ts})))"
