"""`python -m tallyhouse.llm JOB --source FOLDER` runs one operator on the tables in a directory."""

from tallyhouse.cli import main
from tallyhouse.llm.duplicates import near_duplicates
from tallyhouse.llm.languages import language_id
from tallyhouse.llm.mixing import source_mixing
from tallyhouse.llm.neighbours import top_k_search
from tallyhouse.llm.packing import sequence_packing
from tallyhouse.llm.quality import quality_rules
from tallyhouse.llm.tokens import token_counts
from tallyhouse.llm.toxicity import toxicity_scores
from tallyhouse.llm.urls import url_filter
from tallyhouse.llm.warc import warc_round_trip

JOBS = {
    job.__name__: job
    for job in (
        *(url_filter, warc_round_trip, language_id, quality_rules, toxicity_scores),
        *(near_duplicates, token_counts, source_mixing, sequence_packing, top_k_search),
    )
}

if __name__ == "__main__":
    main(jobs=JOBS)
