"""Star schema components: SCD Type 2, date and time dimensions, fact tables and a daily mart."""
