"""Lowercase gazetteers for the PII labelers. They only seed the classifier, which generalizes to unlisted values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

# Common given names and surnames across many languages, excluding those that are also common English words.
GIVEN_NAMES = """aaron abdul adam ahmed aisha akira alan albert alejandro alexander alexandra ali alice amanda amir amy
    ana andrea andreas andrew angela anna anne anthony antonio arjun arthur ashley barbara benjamin betty brian camille
    carlos carmen carol catherine charles chloe christian christine christopher claire claudia daniel david deborah
    deepak diana diego dmitri donald dorothy edward elena elizabeth emily emma eric eva fatima fernando francesco
    francisco françois gabriel gary george giovanni giulia giuseppe hannah hans hassan helen henry hiroshi hugo ibrahim
    ingrid irina isabel isabelle ivan jacob jacques james jan jane jason javier jean jeffrey jennifer jessica joão john
    jonathan jorge jose josé joseph joshua juan julia julie jürgen karen karl katherine kenji kenneth kevin klaus kwame
    lars laura linda lisa louis luca lucas lucia lucía luis manuel marco margaret maria maría marie mario marta mary
    matthew mehmet melissa michael michel michelle miguel mohamed mohammed monika muhammad nancy natalia nicholas
    nicolas nicole noah olga oliver olivia omar pablo patricia patrick paul pedro peter philippe pierre piotr priya
    rachel rafael rahul raj rebecca richard robert roberto ronald ruth ryan sabine samuel sandra sara sarah sergei
    sofia sophie stefan stephanie stephen steven susan teresa thomas timothy ursula victoria walter wei william wolfgang
    yuki yusuf""".split()
SURNAMES = """adams ahmad alvarez anderson andersson bailey bauer becker bennett bernard bianchi campbell carter castro
    chan chen choi clark cohen collins cooper costa cruz davies davis diaz díaz dubois dupont durand edwards esposito
    evans fernandez fernández ferrari ferreira fischer flores fournier garcia garcía gomez gómez gonzalez gonzález gupta
    gutierrez hansen harris hernandez hernández hoffmann howard huang hughes hussain ivanov ivanova jackson jansen
    jensen jimenez johansson johnson jones kaya kelly khan kim kobayashi koch kowalski kumar laurent lee lefebvre leroy
    lewis liu lopez lópez martin martinez martínez mendoza mensah meyer miller mitchell moore morales moreau moreno
    morgan morris müller murphy myers nakamura nelson nguyen nielsen novak nowak okafor oliveira ortiz parker patel
    pereira perez pérez peterson petrov phillips popov rahman ramirez ramos reyes richardson richter rivera roberts
    robinson rodriguez rodríguez rogers romano romero ross rossi ruiz russo sanchez sánchez santos sato schmidt
    schneider schulz scott shah sharma silva singh smirnov smith stewart sullivan suzuki takahashi tanaka taylor
    thompson torres tran turner wagner wang watanabe watson weber williams wilson wong wright yamamoto yang yilmaz zhang
    zhao zhou""".split()
STREET_TYPES = "ave avenue blvd boulevard court drive lane rd road square street terrace way".split()
# Words that mark a capitalized phrase as the name of a place, organization or work.
INSTITUTION_WORDS = """academy act agency airport association award bank bay bridge castle cathedral center centre church
    city college committee company corporation council county department festival foundation gallery group hall harbour
    hospital hotel inc institute island lake library license ltd ministry mount museum park prize river saint san santa
    school society stadium station team theatre tower university valley""".split()
# Words that are capitalized at the start of a sentence and can precede a name without being part of it.
SENTENCE_STARTERS = """a about after afterwards again also although an and as ask at because before both but by call contact
    eventually finally first for from here however if in instead later maybe meanwhile meet next now on once only or
    perhaps please recently since so soon still tell thank thanks that the then there therefore this though to today
    tomorrow tonight unless until when where whereas while why with yesterday yet""".split()
# Access key prefixes used by well-known services.
KEY_PREFIXES = "AKIA ASIA AIza eyJ ghp_ gho_ ghs_ github_pat_ glpat- hf_ npm_ pypi- sk- sk_live_ xoxb- xoxp-".split()


@dataclass(frozen=True)
class Gazetteers:
    """Word lists used by the PII labelers. Override any of them to suit the corpus, for example with a census list."""

    given_names: Sequence[str] = tuple(GIVEN_NAMES)
    surnames: Sequence[str] = tuple(SURNAMES)
    street_types: Sequence[str] = tuple(STREET_TYPES)
    institutions: Sequence[str] = tuple(INSTITUTION_WORDS)
    openers: Sequence[str] = tuple(SENTENCE_STARTERS)
    key_prefixes: Sequence[str] = tuple(KEY_PREFIXES)
