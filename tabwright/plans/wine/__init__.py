"""Wine analyses: latent structure in fourteen laboratory measures."""
