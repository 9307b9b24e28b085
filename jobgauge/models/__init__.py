"""Models trained on job postings: roles, pay, segments, latent skills and topics."""
