"""Daily mart refresh jobs and dashboard reports."""
