"""Jobs over the document collections: web events, reviews, payments and operations logs."""
