"""Full, daily, incremental and multi-source extract jobs for the shop's source systems."""
