"""What one lifecycle request does to the state of its order, and how streams group orders to keep their states."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd

from marketlane.functions.text import ZERO_ADDRESS

#: So many consecutive ids share one entry of a stream's state: handing an entry to Python costs far more than judging a request.
NEIGHBOURS = 256


def plain_rows(frames: Iterable[pd.DataFrame]) -> Iterator[dict]:
    """The rows of ``frames`` as dictionaries of Python values, with None for what is missing."""
    for frame in frames:
        columns = [frame[c].astype(object).where(frame[c].notna(), None).tolist() for c in frame.columns]
        for values in zip(*columns, strict=True):
            yield dict(zip(frame.columns, values, strict=True))


def names_courier(address: str | None) -> bool:
    """Whether a courier's address is given and not the all-zero one."""
    return isinstance(address, str) and address.lower().removeprefix("0x") != ZERO_ADDRESS[2:]


def apply_request(
    order: dict, action: str, keys_error: str | None, address_error: str | None, sender_ok: bool, amount_ok: bool, address: str | None
) -> str | None:
    """Change ``order`` (status, paid, courier, closed) as an accepted request does, or return why it is refused."""
    if action == "pay":
        if keys_error:
            return keys_error
        if order["closed"] or not sender_ok or not amount_ok:
            return "Insufficient funds."
        if order["paid"]:
            return "Transfer already complete."
        order["paid"] = True
    elif action == "pick_up_order":
        if order["status"] != "CREATED":
            return "Invalid order id."
        if address_error:
            return address_error
        if not order["paid"]:
            return "Transfer not complete."
        order["status"], order["courier"] = "PENDING", address
    else:
        if order["status"] != "PENDING":
            return "Invalid order id."
        if keys_error:
            return keys_error
        if not sender_ok:
            return "Invalid customer account."
        if not names_courier(order["courier"]):
            return "Delivery not complete."
        order["status"], order["closed"] = "COMPLETE", True
    return None
