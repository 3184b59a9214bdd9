"""Labour-market plans: job flows and job stock, Silver and Gold."""
