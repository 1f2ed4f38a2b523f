"""Settings for the standard analysis and the customer base shared by most of its queries."""

from datetime import datetime

from pyspark.sql import SparkSession

from custlens.models.purchases import PurchaseModel
from custlens.models.spend import SpendModel
from custlens.operators.cleaning import clean_lines
from custlens.plans.segmentation import CustomerBase, build_customer_base
from custlens.sources.tables import read_lines

# The sales history ends on 9 December 2011.
AS_OF = datetime(2011, 12, 11)
THREE_MONTHS_EARLIER = datetime(2011, 9, 11)
SIX_MONTHS_EARLIER = datetime(2011, 6, 11)
HOLDOUT_CUTOFF = datetime(2011, 9, 18)

HOME_MARKET = "United Kingdom"
TARGET_MARKET = "Germany"

EARLIER_SHEET = "Year 2009-2010"
LATER_SHEET = "Year 2010-2011"

CAMPAIGN_SEGMENTS = ("loyal_customers", "at_risk", "cant_loose", "need_attention")

# Parameter estimates published by the models' authors, used to score without fitting.
STORED_PURCHASE_MODEL = PurchaseModel(r=0.243, alpha=4.414, a=0.793, b=2.426)
STORED_SPEND_MODEL = SpendModel(p=6.25, q=3.74, v=15.44)


def load_capped_customer_base(spark: SparkSession, data_dir: str) -> CustomerBase:
    """Build per-customer totals from cleaned, capped invoice lines as of ``AS_OF``."""
    return build_customer_base(clean_lines(read_lines(spark, data_dir)), AS_OF)
