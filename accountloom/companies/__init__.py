"""Company record linkage across CRM, vendor and product data, by domain, name and shared users."""
