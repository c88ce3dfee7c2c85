"""Shop business rules shared across jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, isnotnull, lit, when

from millrace.functions.numbers import Bins, is_finite
from millrace.functions.predicates import in_range, is_allowed
from millrace.functions.text import clean_phone, digits_only, standardize_text

# Allowed order statuses in the order file and the shop database.
FILE_STATUSES = ("cancelled", "completed", "pending", "shipped")
SHOP_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")

# Valid ranges (inclusive) for age, order amount and rating.
AGE_RANGE = (0, 120)
ORDER_AMOUNT_RANGE = (0, 1_000_000)
RATING_RANGE = (1, 5)
# Minimum valid price: one cent.
MIN_PRICE = 0.01

# Size bins for order amount and quantity.
AMOUNT_BINS = Bins((0, 100, 500, 1000, 10000), ("small", "medium", "large", "xlarge"))
QUANTITY_BINS = Bins((0, 1, 3, 10, 100), ("single", "few", "many", "bulk"))


def order_checks() -> dict[str, Column]:
    """Return the validation checks that a shop database order must pass to be loaded."""
    return {
        "valid_amount": in_range("total_amount", *ORDER_AMOUNT_RANGE),
        "valid_status": is_allowed("status", SHOP_STATUSES),
    }


def catalog_checks() -> dict[str, Column]:
    """Return the validation checks for catalog entries."""
    return {
        "has_id": isnotnull("product_id"),
        "valid_price": is_finite("price") & in_range("price", MIN_PRICE),
    }


def valid_rating() -> Column:
    """Return a review's rating with two decimal places, or null if it is out of range."""
    return when(in_range("rating", *RATING_RANGE), col("rating").cast("decimal(3,2)"))


def full_name() -> Column:
    """Concatenate a customer's first and last name."""
    return concat("first_name", lit(" "), "last_name")


def normalize_email() -> Column:
    """Lowercase the email and strip surrounding whitespace."""
    return standardize_text("email", ["lowercase", "strip"])


def normalize_phone() -> Column:
    """Format the phone number as +7 followed by digits, replacing the domestic trunk prefix 8."""
    return clean_phone("phone", "+7", trunk_prefix="8", empty_as_null=True)


def normalize_contact() -> dict[str, Column]:
    """Return a customer's contact columns in the warehouse's canonical format."""
    return {
        "email": normalize_email(),
        "phone": digits_only("phone"),
        "city": standardize_text("city", ["strip", "title"]),
        "country": standardize_text("country", ["strip", "uppercase"]),
    }
