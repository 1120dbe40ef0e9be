"""Machine learning models: latent factors, embeddings, reader segmentation and reader behaviour classifiers."""
