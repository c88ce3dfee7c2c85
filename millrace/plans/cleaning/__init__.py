"""Jobs that clean the customer, order, product and point-of-sale files and the legacy CRM dump."""
