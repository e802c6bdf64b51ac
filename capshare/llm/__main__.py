"""CLI entry point for the corpus jobs: ``python -m capshare.llm JOB --input DIR [--output DIR] [settings]``."""

from capshare.cli import main
from capshare.llm.chat import chat_examples
from capshare.llm.decontamination import benchmark_contamination
from capshare.llm.fill_in_middle import infilling_digests, infilling_examples
from capshare.llm.jaccard_join import near_duplicate_components
from capshare.llm.language_id import document_languages
from capshare.llm.packing import packing_plan
from capshare.llm.quality import document_quality, good_documents, rejection_reasons
from capshare.llm.secret_scan import document_secrets
from capshare.llm.token_counts import document_token_counts
from capshare.llm.toxicity import document_toxicity
from capshare.llm.vector_codes import compressed_embeddings, embedding_codes
from capshare.llm.vector_index import nearest_embeddings
from capshare.llm.warc import archived_pages

JOBS = {
    job.__name__: job
    for job in (
        archived_pages,
        document_languages,
        document_quality,
        good_documents,
        rejection_reasons,
        document_toxicity,
        near_duplicate_components,
        benchmark_contamination,
        document_secrets,
        nearest_embeddings,
        embedding_codes,
        compressed_embeddings,
        infilling_examples,
        infilling_digests,
        document_token_counts,
        packing_plan,
        chat_examples,
    )
}

if __name__ == "__main__":
    raise SystemExit(main(jobs=JOBS, program="capshare.llm"))
