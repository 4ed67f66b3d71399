"""Balance sheets, income statements and cash flows across periods and collections."""
