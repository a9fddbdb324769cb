"""Three small synthetic feeds with rows that exercise every cleaning rule and quality check."""

from shopstrata.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS

DIRTY_FEEDS = {
    CUSTOMERS: [
        ("C1", "  Asha   Rao ", "Bergen"),
        ("C2", "Ben Dup", "Oslo"),
        ("C2", "Ben", "New   Town"),
        (None, "No Id", "Oslo"),
        (" ", "Blank Id", "Oslo"),
        ("C5", None, "Oslo"),
        ("C6", " \t", "Oslo"),
        ("C7", "Gia", None),
        (" 008 ", "\tHal", "Molde"),
    ],
    ORDERS: [
        ("O1", "C1", "2026-08-16", "Cancelled"),
        ("O1", "C1", "2026-08-15", "Delivered"),
        ("O2", "C2", "08/15/2026", " cancelled "),
        ("O3", "C1", "15-08-2026", "DELIVERED"),
        ("O4", "008", "8/15/26", "delivered"),
        ("O5", "C2", "2026-02-30", "Delivered"),
        ("O6", "C2", None, "Delivered"),
        ("O7", None, "2026-08-15", "Delivered"),
        (None, "C1", "2026-08-15", "Delivered"),
        ("O8", "C1", "2026-08-15", "Pending"),
        ("O9", "C1", "2026-08-15", None),
        ("O10", "C999", "2026-08-15", "Delivered"),
        ("O11", "C1", "12/31/2099", "Delivered"),
    ],
    ORDER_ITEMS: [
        ("O1", "Mug", "2", "10.50"),
        ("O1", "Card", "1", "0"),
        ("O2", "Mug", "3", "5.25"),
        ("O3", "Bag", "0", "9.99"),
        ("O3", "Bag", "-1", "9.99"),
        ("O4", None, "1", "3.00"),
        ("O4", "Pot", "x", "3.00"),
        ("O4", "Pot", "2.7", "3.00"),
        ("O4", "Tea", "4", "2.25"),
        ("O4", "Tea", "4", "2.25"),
        ("O10", "Mug", "1", "-1"),
        (None, "Mug", "1", "1.00"),
        ("O5", "Mug", "1", "1.00"),
        ("O404", "Mug", "1", "1.00"),
        ("O11", "Mug", "1", "7.00"),
    ],
}
