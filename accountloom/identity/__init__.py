"""Identity resolution across CRM contacts, web visitors and product users."""
