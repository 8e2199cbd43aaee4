"""Display labels for status, movement and document-type codes.

Codes stay stable English upper-case texts in every table; labels are only
attached for display, per locale. A code without a label passes through
unchanged, so a new status never turns into a null on a report.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import col

# Turkish display labels, as shown on the legacy reports, per code domain.
LABELS_TR: dict[str, dict[str, str]] = {
    "sales_order": {
        "DRAFT": "Taslak",
        "APPROVED": "Onaylandı",
        "RESERVED": "Rezerve",
        "PARTIALLY_SHIPPED": "Kısmi Sevk",
        "SHIPPED": "Sevk Edildi",
        "CANCELLED": "İptal",
    },
    "purchase_order": {
        "DRAFT": "Taslak",
        "APPROVED": "Onaylandı",
        "PARTIALLY_RECEIVED": "Kısmi Alındı",
        "RECEIVED": "Alındı",
        "CANCELLED": "İptal",
    },
    "production_order": {
        "DRAFT": "Taslak",
        "RELEASED": "Yayınlandı",
        "IN_PROGRESS": "Üretimde",
        "COMPLETED": "Tamamlandı",
        "CANCELLED": "İptal",
    },
    "document": {
        "DRAFT": "Taslak",
        "POSTED": "Gönderildi",
        "CANCELLED": "İptal",
    },
    "movement_type": {
        "PURCHASE_RECEIPT": "Satın Alma Girişi",
        "SALES_SHIPMENT": "Satış Çıkışı",
        "PRODUCTION_OUTPUT": "Üretim Çıktısı",
        "PRODUCTION_CONSUMPTION": "Üretim Tüketimi",
        "TRANSFER_IN": "Transfer Girişi",
        "TRANSFER_OUT": "Transfer Çıkışı",
        "ADJUSTMENT_IN": "Düzeltme Artış",
        "ADJUSTMENT_OUT": "Düzeltme Azalış",
    },
    "doc_type": {
        "SO": "Satış Siparişi",
        "PO": "Satın Alma Siparişi",
        "PRO": "Üretim Emri",
        "GR": "Mal Kabul",
        "SH": "Sevkiyat",
    },
}

# English display labels.
LABELS_EN: dict[str, dict[str, str]] = {
    "sales_order": {
        "DRAFT": "Draft",
        "APPROVED": "Approved",
        "RESERVED": "Reserved",
        "PARTIALLY_SHIPPED": "Partially shipped",
        "SHIPPED": "Shipped",
        "CANCELLED": "Cancelled",
    },
    "purchase_order": {
        "DRAFT": "Draft",
        "APPROVED": "Approved",
        "PARTIALLY_RECEIVED": "Partially received",
        "RECEIVED": "Received",
        "CANCELLED": "Cancelled",
    },
    "production_order": {
        "DRAFT": "Draft",
        "RELEASED": "Released",
        "IN_PROGRESS": "In progress",
        "COMPLETED": "Completed",
        "CANCELLED": "Cancelled",
    },
    "document": {
        "DRAFT": "Draft",
        "POSTED": "Posted",
        "CANCELLED": "Cancelled",
    },
    "movement_type": {
        "PURCHASE_RECEIPT": "Purchase receipt",
        "SALES_SHIPMENT": "Sales shipment",
        "PRODUCTION_OUTPUT": "Production output",
        "PRODUCTION_CONSUMPTION": "Production consumption",
        "TRANSFER_IN": "Transfer in",
        "TRANSFER_OUT": "Transfer out",
        "ADJUSTMENT_IN": "Adjustment in",
        "ADJUSTMENT_OUT": "Adjustment out",
    },
    "doc_type": {
        "SO": "Sales order",
        "PO": "Purchase order",
        "PRO": "Production order",
        "GR": "Goods receipt",
        "SH": "Shipment",
    },
}

LOCALES = {"tr": LABELS_TR, "en": LABELS_EN}
DOMAINS = tuple(LABELS_EN)


def label(code: str | Column, domain: str, locale: str = "tr") -> Column:
    """Label of a code in one domain; unknown codes (and nulls) pass through."""
    mapping = LOCALES[locale][domain]
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    c = col(code)
    return F.coalesce(F.try_element_at(lookup, c), c)


def with_labels(df: DataFrame, column: str, domain: str, locale: str = "tr", name: str | None = None) -> DataFrame:
    """Add ``<column>_label`` (or ``name``) holding the display label of ``column``."""
    return df.withColumn(name or f"{column}_label", label(column, domain, locale))
