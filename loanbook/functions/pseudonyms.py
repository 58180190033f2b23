"""Pseudonyms: equal texts give equal ones, and nobody without the secret can compute or test them."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F


def pseudonym(value: Column | str, kind: str, secret: str, length: int = 32) -> Column:
    """``length`` characters (of 6 bits each) that stand for a text of one ``kind``; null stays null.

    Each kind has a key of its own, so an account and a user of the same text cannot be told to be equal. The text is
    hashed twice with the key, as in an HMAC. Ten characters or more keep different texts apart in practice.
    """
    key = F.lit(hmac.new(secret.encode(), kind.encode(), hashlib.sha256).hexdigest())
    text = F.col(value) if isinstance(value, str) else value
    digest = F.sha2(F.concat(key, F.sha2(F.concat(key, text), 256)), 256)
    return F.substring(F.base64(F.unhex(digest)), 1, length)
