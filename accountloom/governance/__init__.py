"""Account access control, and audits of the account assistant's access and factual accuracy."""
