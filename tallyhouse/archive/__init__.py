"""Immutable snapshots of finance data, and the merged payment file."""

from tallyhouse.archive.freezing import freeze_snapshot, frozen_history_cutover
from tallyhouse.archive.payment_file import update_payment_file
from tallyhouse.archive.restatements import revenue_lookback_audit

__all__ = [
    "freeze_snapshot",
    "frozen_history_cutover",
    "revenue_lookback_audit",
    "update_payment_file",
]
