"""Edge cases of the JSON field rule, pickers, sets, keys and id-derived values."""

import datetime as dt

from coursecat.functions.address import address_key
from coursecat.functions.identity import age_label, birth_year
from coursecat.functions.text import to_day, to_decimal_number, to_whole_number
from coursecat.operators.latest import newest_attributes, newest_per_key
from coursecat.plans import courses as C
from coursecat.plans import detail as D
from coursecat.plans import listing as L
from coursecat.plans import providers as P
from coursecat.plans import runs as U
from coursecat.plans import trainers as T
from coursecat.plans.worklist import assign_detail_batches, detail_worklist
from tests.rows import T0, T1, detail_answer, doc, listing_page, responses, table


def pages(spark):
    good = [doc("C1")]
    return responses(spark, [
        listing_page(1, "c", 0, good), listing_page(2, "c", 24, good), listing_page(3, "c", 48, good),
        listing_page(4, "c", 72, None, status=500), listing_page(5, "c", 96, good),
        # a second crawl whose first answer at offset 0 is bad and a later duplicate is good
        listing_page(6, "d", 0, None, status=503), listing_page(7, "d", 0, good), listing_page(8, "d", 24, good),
        # a crawl with only empty groups
        listing_page(9, "e", 0, []),
    ])


def test_usable_pages_stop_at_first_bad_page(spark):
    got = L.usable_listing_pages(pages(spark), start_row=30).collect()
    assert sorted((r.crawl_id, r.start_row) for r in got) == [("c", 24), ("c", 48), ("d", 24)]


def test_usable_pages_smallest_response_id_counts(spark):
    got = L.usable_listing_pages(pages(spark), start_row=0).collect()
    assert sorted((r.crawl_id, r.start_row) for r in got) == [("c", 0), ("c", 24), ("c", 48)]


def test_usable_pages_from_first_landed_offset(spark):
    late = responses(spark, [listing_page(1, "r", 48, [doc("C9")]), listing_page(2, "r", 72, [doc("C8")])])
    assert L.usable_listing_pages(late, start_row=0).count() == 0
    assert L.usable_listing_pages(late, start_row=None).count() == 2


def test_listing_documents_first_doc_only(spark):
    two = {"groupValue": "g1", "doclist": {"docs": [{"Course_Ref_No": "A"}, {"Course_Ref_No": "B"}]}}
    groups = [two, {}, {"groupValue": "g3", "doclist": {"docs": []}}, {"groupValue": None}]
    docs = L.listing_documents(responses(spark, [listing_page(1, "c", 0, groups)])).collect()
    assert [(r.group_index, r.group_value, r.doc) for r in sorted(docs, key=lambda r: r.group_index)] == [
        (0, "g1", '{"Course_Ref_No":"A"}'), (1, "", "{}"), (3, None, "{}")]


def listing_docs(spark, *fields):
    groups = [doc(f"C{i}", **f) for i, f in enumerate(fields)]
    return L.listing_document_rows(responses(spark, [listing_page(1, "c", 0, groups)]))


def test_field_rule_missing_blank_null_number(spark):
    rows = L.flatten_listing_courses(listing_docs(spark, {
        "Course_Title": None, "Course_Quality_NumberOfRespondents": 10, "Course_Quality_Stars_Rating": 4.5,
        "Tol_Cost_of_Trn_Per_Trainee": "450", "UEN": " U1 "})).collect()
    r = rows[0]
    assert r.course_title is None and r.course_funding_method == ""
    assert float(r.quality_count_respondents) == 10 and float(r.quality_rating_out_of_5) == 4.5
    assert r.course_fees is None and r.training_partner_uen == " U1 "


def test_area_pairs_stop_at_shorter_array(spark):
    rows = L.flatten_training_areas(listing_docs(spark, {
        "Area_of_Training": ["10", 2, "7"], "Area_of_Training_text": ["IT", "Arts"]})).collect()
    assert sorted((r.area_of_training_id, r.area_of_training_text) for r in rows) == [("10", "IT"), ("2", "Arts")]


def test_languages_strip_unicode_space_and_keep_blank(spark):
    rows = L.flatten_languages(listing_docs(spark, {
        "Medium_of_Instruction_text": ["\tEnglish ", " ", None, "　Malay ", "english"]})).collect()
    assert sorted((r.language_of_instruction for r in rows), key=lambda v: (v is not None, v or "")) == [
        None, "", "English", "Malay", "english"]


def test_tags_are_kept_as_sent(spark):
    rows = L.flatten_scheme_tags(listing_docs(spark, {"Tags_text_SFInitiatives": [" Digital", "Digital ", "Digital"]}))
    assert sorted(r.scheme_initiatives_tag for r in rows.collect()) == [" Digital", "Digital", "Digital "]


def details(spark, *bodies):
    return D.valid_detail_rows(responses(spark, [detail_answer(i, f"C{i}", b) for i, b in enumerate(bodies)]))


def test_valid_payloads_and_null_data(spark):
    # made-up bodies: data null, no data key, truncated JSON, a failed status
    rows = responses(spark, [detail_answer(1, "C1", '{"data":null}'), detail_answer(2, "C2", "{}"),
                             detail_answer(3, "C3", '{"data": {"x'), detail_answer(4, "C4", None, status=500)])
    valid = D.valid_detail_payloads(rows).collect()
    assert [(r.response_id, r.data_kind) for r in valid] == [(1, "null")]
    flat = D.flatten_course_details(D.valid_detail_rows(rows)).collect()
    assert flat[0].course_reference_number == "" and flat[0].count_attendees is None


def test_training_modes_keep_non_object_elements(spark):
    payload = {"data": {"courseReferenceNumber": "C1",
                        "modeOfTrainings": [{"description": "Online"}, 7, {"description": None}, None]}}
    got = sorted((r.mode_of_training_description for r in D.flatten_training_modes(details(spark, payload)).collect()),
                 key=lambda v: (v is not None, v or ""))
    assert got == [None, "", "", "Online"]


def test_runs_skip_non_objects_and_trainers_keep_blank_links(spark):
    payload = {"data": {"courseReferenceNumber": "C1", "courseAttendeeCount": 4.0, "courseRuns": [
        {"courseRunId": "R1", "intakeSize": 20, "linkCourseRunTrainer": [
            {"trainer": {"uuid": "P1"}}, {"trainer": None}, {}, 5]}, 7]}}
    frame = details(spark, payload)
    runs = D.flatten_course_runs(frame).collect()
    assert [(r.course_run_id, r.course_intake_size, r.address_block) for r in runs] == [("R1", 20, "")]
    assert sorted(r.trainer_uuid for r in D.flatten_trainers(frame).collect()) == ["", "", "P1"]
    assert D.flatten_course_details(frame).collect()[0].count_attendees is None


def test_job_roles_split_strip_and_skip_non_strings(spark):
    frame = details(spark, {"data": {"relevantJobRoles": " A, ,B,A　"}}, {"data": {"relevantJobRoles": 7}})
    assert sorted(r.job_role for r in D.flatten_job_roles(frame).collect()) == ["A", "A", "B"]


def test_newest_per_key_ties_and_null_keys(spark):
    df = table(spark, "courses", [
        dict(course_reference_number="K", course_title="old", _accessed_at=T0),
        dict(course_reference_number="K", course_title="new", _accessed_at=T1),
        dict(course_reference_number=None, course_title="b", _accessed_at=T1),
        dict(course_reference_number=None, course_title="a", _accessed_at=T1),
        dict(course_reference_number="", course_title=None, _accessed_at=T1),
        dict(course_reference_number="", course_title="x", _accessed_at=T1),
    ])
    got = {r.course_reference_number: r.course_title for r in newest_per_key(df, ["course_reference_number"]).collect()}
    assert got == {"K": "new", None: "a", "": None}
    again = newest_per_key(newest_per_key(df, ["course_reference_number"]), ["course_reference_number"])
    assert again.count() == 3


def test_worklist_bound_and_batches(spark):
    courses = table(spark, "courses", [dict(course_reference_number=c) for c in ["C1", "C2", "C2", "C3", None]])
    got = detail_worklist(courses, "C2").orderBy("position").collect()
    assert [(r.course_reference_number, r.position) for r in got] == [("C2", 1), ("C3", 2)]
    assert detail_worklist(courses).orderBy("position").first().course_reference_number is None
    many = table(spark, "courses", [dict(course_reference_number=f"K{i:04d}") for i in range(201)])
    sizes = assign_detail_batches(many.repartition(7)).groupBy("batch").count().orderBy("batch").collect()
    assert [r["count"] for r in sizes] == [100, 100, 1]
    positions = [r.position for r in detail_worklist(many.repartition(5)).orderBy("course_reference_number").collect()]
    assert positions == list(range(1, 202))


def test_latest_area_compares_ids_as_text(spark):
    areas = table(spark, "training_areas", [
        dict(course_reference_number="C1", area_of_training_id="2", area_of_training_text="Arts"),
        dict(course_reference_number="C1", area_of_training_id="10", area_of_training_text="IT")])
    assert C.latest_training_area(areas).first().area_of_training_id == "10"


def test_newest_null_name_wins(spark):
    rows = table(spark, "trainers", [
        dict(trainer_uuid="P1", trainer_name="Old", _accessed_at=T0),
        dict(trainer_uuid="P1", trainer_name=None, _accessed_at=T1)])
    got = newest_attributes(rows, "trainer_uuid", ["trainer_name"]).collect()
    assert [r.trainer_name for r in got] == [None, None]


def test_satellite_only_key_gives_null_key_rows(spark):
    def empty(name):
        return table(spark, name, [])

    langs = table(spark, "languages", [dict(course_reference_number="y", language_of_instruction="English")])
    roles = table(spark, "job_roles", [dict(course_reference_number="y", job_role="Analyst")])
    details_only = table(spark, "course_details", [dict(course_reference_number="z", count_attendees=5)])
    model = C.model_courses(empty("courses"), empty("training_areas"), langs, empty("featured_initiatives"),
                            empty("scheme_initiatives"), details_only, empty("mode_of_trainings"), roles).collect()
    keys = sorted(((r.course_reference_number or "-"), tuple(r.languages_of_instruction), tuple(r.job_roles),
                   r.count_attendees or 0) for r in model)
    assert keys == [("-", (), ("Analyst",), 0), ("-", ("English",), (), 0), ("z", (), (), 5)]


def test_repeated_postal_code_multiplies_rooms(spark):
    runs = table(spark, "course_runs", [dict(course_run_id="R1", course_reference_number="C1",
                                              address_postal_code="000001")])
    lookup = spark.createDataFrame([("000001", "1", "A ROAD", 1.0, 2.0), ("000001", None, "B ROAD", 1.5, 2.5)],
                                   "postal_code string, block_number string, road_name string, "
                                   "latitude double, longitude double")
    got = U.model_locations(runs, lookup).collect()
    assert sorted((r.address_block, r.address_street) for r in got) == [("", "B ROAD"), ("1", "A ROAD")]


def test_run_roster_merges_null_and_blank(spark):
    rows = table(spark, "trainers", [dict(course_run_id="R1", trainer_uuid=u) for u in ["P1", "", None]])
    r = U.run_roster(rows).first()
    assert (r.trainer_uuids, r.count_trainers_with_info) == (["", "P1"], 2)


def test_weighted_rating_and_zero_denominator(spark):
    courses = table(spark, "courses", [
        dict(course_reference_number="A", training_partner_uen="U1", training_partner_name="N",
             quality_count_respondents=n, quality_rating_out_of_5=r)
        for n, r in [("10", "4.0"), ("30", "5.0"), ("10", "")]] + [
        dict(course_reference_number="B", training_partner_uen="U2", training_partner_name="M",
             quality_count_respondents="0", quality_rating_out_of_5="4.0")])
    got = {r.training_partner_uen: r.average_rating_out_of_5
           for r in P.model_providers(courses, table(spark, "course_details", [])).collect()}
    assert abs(got["U1"] - 3.8) < 1e-9 and got["U2"] is None


def test_primary_area_ties_and_null_area(spark):
    areas = {**{f"C{i}": ("P1", a) for i, a in enumerate(["2", "2", "10", "10"])},
             **{f"D{i}": ("P2", a) for i, a in enumerate([None, None, None, "2"])}}
    taught = spark.createDataFrame([(who, crn) for crn, (who, _) in areas.items()],
                                   "trainer_uuid string, course_reference_number string")
    stored = table(spark, "training_areas", [
        dict(course_reference_number=crn, area_of_training_id=a, area_of_training_text=a) for crn, (_, a) in areas.items() if a])
    got = {r.trainer_uuid: r.primary_area_of_training_id
           for r in T.trainer_primary_area(T.trainer_area_counts(taught, stored)).collect()}
    assert got == {"P1": "10", "P2": None}


def test_text_typing(spark):
    df = spark.createDataFrame([(v,) for v in ["", "None", "nan", "NaN", "12.0", "12", "4.5", None]], "v string")
    got = df.select("v", to_whole_number("v").alias("n"), to_decimal_number("v").alias("d")).collect()
    assert {r.v: (r.n, r.d) for r in got} == {
        "": (None, None), "None": (None, None), "nan": (None, None), "NaN": (None, None),
        "12.0": (None, 12.0), "12": (12, 12.0), "4.5": (None, 4.5), None: (None, None)}
    dates = spark.createDataFrame([("2024-02-31",), ("2024-03-01T10:00:00Z",), ("",), ("2024-3-1",)], "v string")
    assert [r.d for r in dates.select(to_day("v").alias("d")).collect()] == [None, dt.date(2024, 3, 1), None, None]


def test_registration_gaps_signed(spark):
    runs = table(spark, "course_runs", [dict(course_run_id="R1", course_run_start_date="2024-03-01",
                                              registration_start_date="2024-02-01",
                                              registration_end_date="2024-03-05")])
    r = U.registration_gaps(runs).first()
    assert (r.days_registration_end_2_course_start, r.days_registration_start2end) == (-4, 33)


def test_address_key_has_no_separator(spark):
    parts = ["address_block", "address_street", "address_floor", "address_unit", "address_building",
             "address_postal_code", "address_room"]
    rows = [("1", "23", "", "", "", "", ""), ("12", "3", "", "", "", "", ""), ("", "", "", "", "", "", ""),
            ("", None, "", "", "", "", "")]
    keys = [r.k for r in spark.createDataFrame(rows, ", ".join(f"{p} string" for p in parts))
            .select(address_key().alias("k")).collect()]
    assert keys == ["202cb962ac59075b964b07152d234b70"] * 2 + ["d41d8cd98f00b204e9800998ecf8427e", None]


def test_birth_year_and_age(spark):
    # made-up masked id numbers
    ids = ["S68XXXXXX", "s85XXXXXX", "T01XXXXXX", "S67XXXXXX", "S12", "s67XXXXXX", "S85", "TABXXXXXX",
           "G90XXXXXX", None]
    df = spark.createDataFrame([(i,) for i in ids], "n string")
    got = df.select("n", birth_year("n").alias("y")).select(
        "n", "y", age_label("n", "y", dt.date(2025, 6, 1)).alias("a")).collect()
    assert [(r.y, r.a) for r in got] == [
        ("1968", "57"), ("1985", "40"), ("2001", "24"), (None, "58 or older"), (None, "58 or older"),
        (None, "Unknown"), (None, "Unknown"), (None, "Unknown"), (None, "Unknown"), (None, "Unknown")]
